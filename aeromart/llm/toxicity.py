"""Toxicity classifier trained on confirmed toxic examples and an unlabelled corpus.

Spark computes the document frequency of each word and word stem in both datasets. Terms that are
much more frequent in the toxic examples are selected as features (cues), and their weights are
fitted with positive-unlabelled (PU) learning. No text is assumed to be non-toxic.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.batches import (
    hash_strings,
    slice_batches,
    sorted_distinct,
    split_words,
)
from aeromart.llm.expressions import null_to_empty
from aeromart.llm.positive_unlabelled import SparseExamples, fit_weights, sigmoid
from aeromart.sources import ScratchTable

_STEM_CHARACTERS = 5
_WORDS_ONLY = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class TrainingConfig:
    """Feature selection, sampling and regularization settings.

    Of the terms in at least `min_texts` toxic examples, the `max_terms` most frequent are counted
    across the corpus. A term qualifies as a feature if its precision, estimated from those counts,
    is at least `min_precision` and its G statistic is at least `min_evidence`. The top `max_cues`
    by G statistic are kept. Weights are fitted on one sample of toxic texts and one of unlabelled
    texts, each targeting at most `sample_rows` rows and `sample_cues` total feature occurrences.
    """

    min_texts: int = 2
    max_terms: int = 1 << 20
    min_precision: float = 0.5
    min_evidence: float = 10.0
    max_cues: int = 1 << 16
    sample_rows: int = 50_000
    sample_cues: int = 2_000_000
    penalty: float = 1e-4

    def fraction(self, n_texts: int, doc_freqs: np.ndarray) -> float:
        """Return the largest sampling fraction allowed by `sample_rows` and `sample_cues`."""
        return 1 / max(
            1, n_texts / self.sample_rows, int(doc_freqs.sum()) / self.sample_cues
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with sorted feature hashes in `cues` and their `weights`, followed by the bias."""

    cues: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        toxic: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        text_col: str = "text",
        training: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on `toxic` examples and an unlabelled corpus whose toxic fraction is `prior`.

        Null and empty texts count as examples with no features, and rows are not deduplicated. If
        either input is empty, the model scores every text as `prior`.
        """
        if not 0 < prior < 1:
            raise ValueError("the class prior must lie between 0 and 1")
        toxic, corpus = (
            df.select(null_to_empty(text_col).alias("text"))
            for df in (toxic, unlabelled)
        )
        with ScratchTable(toxic, "toxic-texts") as toxic:
            n_toxic, n_corpus = toxic.count(), corpus.count()
            terms, toxic_freqs = _frequent_terms(toxic, training)
            corpus_freqs = _document_frequencies(terms, corpus)
            selected = _select_features(
                toxic_freqs, n_toxic, corpus_freqs, n_corpus, prior, training
            )
            toxic_sample = _sample_examples(
                toxic,
                terms[selected],
                training.fraction(n_toxic, toxic_freqs[selected]),
            )
            corpus_sample = _sample_examples(
                corpus,
                terms[selected],
                training.fraction(n_corpus, corpus_freqs[selected]),
            )
        if not toxic_sample.count or not corpus_sample.count:
            return cls(terms[:0], np.log([prior / (1 - prior)]))
        return cls(
            terms[selected],
            fit_weights(
                toxic_sample, corpus_sample, len(selected), prior, training.penalty
            ),
        )

    def score(
        self,
        docs: DataFrame,
        passthrough_cols: list[Column | str],
        text_col: str = "text",
    ) -> DataFrame:
        """Return `passthrough_cols` and a toxicity `score` in [0, 1] for each row's full text.

        Null and empty texts score the same as any text with no features. Features are binary, so
        long texts do not dilute them. Duplicate rows get the same score, other columns are ignored,
        and empty input yields no rows.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast((self.cues, self.weights))

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary, weights = model_bc.value
            for batch in slice_batches(batches):
                scores = sigmoid(
                    _vectorize_texts(vocabulary, batch["text"]).margins(weights)
                )
                yield pa.record_batch({"carried": batch["carried"], "score": scores})

        texts = docs.select(
            F.struct(*passthrough_cols).alias("carried"),
            null_to_empty(text_col).alias("text"),
        )
        schema = texts.select(
            "carried", F.lit(None).cast("double").alias("score")
        ).schema
        return texts.mapInArrow(score_batches, schema).select("carried.*", "score")


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each word's row and dictionary index, plus the dictionary's word and stem hashes."""
    normalized = [
        text.lower().encode().translate(_WORDS_ONLY) for text in texts.to_pylist()
    ]
    words, row_indices = split_words(
        pa.array(normalized, pa.large_binary()).view(pa.large_string())
    )
    stems = pc.utf8_slice_codeunits(
        words.dictionary, 0, _STEM_CHARACTERS
    ).dictionary_encode()
    hash_arrays = [
        hash_strings(words.dictionary),
        hash_strings(stems.dictionary, seed=1)[stems.indices],
    ]
    return (
        row_indices,
        words.indices.to_numpy(),
        [hashes.view(np.int64) for hashes in hash_arrays],
    )


def _vectorize_texts(vocabulary: np.ndarray, texts: pa.Array) -> SparseExamples:
    """Build a binary document-term matrix over the sorted term hashes in `vocabulary`."""
    return _build_occurrence_matrix(vocabulary, *_extract_terms(texts), len(texts))


def _build_occurrence_matrix(
    vocabulary: np.ndarray,
    row_indices: np.ndarray,
    word_indices: np.ndarray,
    hash_arrays: list[np.ndarray],
    n_texts: int,
) -> SparseExamples:
    flat_indices = []
    for hashes in hash_arrays:
        term_indices = vocabulary.searchsorted(hashes)
        in_vocab = term_indices < len(vocabulary)
        in_vocab[in_vocab] = vocabulary[term_indices[in_vocab]] == hashes[in_vocab]
        in_vocab = in_vocab[word_indices]
        flat_indices.append(
            row_indices[in_vocab] * len(vocabulary)
            + term_indices[word_indices[in_vocab]]
        )
    return SparseExamples(
        *np.divmod(
            sorted_distinct(np.concatenate(flat_indices)), max(1, len(vocabulary))
        ),
        n_texts,
    )


def _frequent_terms(
    toxic: DataFrame, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most frequent terms and their document frequencies."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            row_indices, word_indices, hash_arrays = _extract_terms(batch["text"])
            terms = sorted_distinct(np.concatenate(hash_arrays))
            occurrences = _build_occurrence_matrix(
                terms, row_indices, word_indices, hash_arrays, len(batch)
            )
            yield pa.record_batch(
                {"term": terms, "texts": np.bincount(occurrences.columns)}
            )

    top_terms = (
        _sum_term_counts(toxic.mapInArrow(count_terms, "term bigint, texts bigint"))
        .filter(F.col("texts") >= training.min_texts)
        .orderBy(F.desc("texts"), "term")
        .limit(training.max_terms)
        .toArrow()
        .sort_by("term")
    )
    return top_terms["term"].to_numpy(), top_terms["texts"].to_numpy()


def _document_frequencies(sorted_terms: np.ndarray, corpus: DataFrame) -> np.ndarray:
    """Count the texts in `corpus` that contain each term."""
    terms_bc = corpus.sparkSession.sparkContext.broadcast(sorted_terms)

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(terms_bc.value), np.int64)
        for batch in slice_batches(batches):
            np.add.at(
                doc_freqs, _vectorize_texts(terms_bc.value, batch["text"]).columns, 1
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    term_counts = _sum_term_counts(
        corpus.mapInArrow(count_terms, "term bigint, texts bigint")
    ).toArrow()
    totals = np.zeros(len(terms_bc.value), np.int64)
    totals[term_counts["term"].to_numpy()] = term_counts["texts"].to_numpy()
    return totals


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(F.sum("texts").alias("texts"))


def _select_features(
    toxic_freqs: np.ndarray,
    n_toxic: int,
    corpus_freqs: np.ndarray,
    n_corpus: int,
    prior: float,
    training: TrainingConfig,
) -> np.ndarray:
    """Return the indices of the terms selected as features, in ascending order."""
    expected = n_toxic * (corpus_freqs + 1) / (n_corpus + 1)
    lift = toxic_freqs / expected
    g_statistic = 2 * (toxic_freqs * np.log(lift) - (toxic_freqs - expected))
    meets_precision = (lift > 1) & (prior * lift >= training.min_precision)
    candidates = np.flatnonzero(
        meets_precision & (g_statistic >= training.min_evidence)
    )
    return np.sort(
        candidates[
            np.argsort(-g_statistic[candidates], kind="stable")[: training.max_cues]
        ]
    )


def _sample_examples(
    texts: DataFrame, sorted_terms: np.ndarray, fraction: float
) -> SparseExamples:
    """Sample and vectorize `texts`, collecting only the feature indices to the driver."""
    terms_bc = texts.sparkSession.sparkContext.broadcast(sorted_terms)

    def vectorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            occurrences = _vectorize_texts(terms_bc.value, batch["text"])
            offsets = occurrences.rows.searchsorted(np.arange(occurrences.count + 1))
            feature_indices = pa.ListArray.from_arrays(
                offsets, occurrences.columns.astype(np.int32)
            )
            yield pa.record_batch({"cues": feature_indices})

    sample = texts.sample(fraction=min(1.0, fraction), seed=0)
    feature_indices = (
        sample.mapInArrow(vectorize_batches, "cues array<int>")
        .toArrow()["cues"]
        .combine_chunks()
    )
    row_indices = pc.list_parent_indices(feature_indices).to_numpy()
    return SparseExamples(
        row_indices, feature_indices.flatten().to_numpy(), len(feature_indices)
    )
