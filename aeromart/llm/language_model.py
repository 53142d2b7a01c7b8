"""Per-language text likelihoods based on byte 4-gram frequencies."""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.batches import slice_batches
from aeromart.llm.expressions import null_to_empty
from aeromart.sources import ScratchTable

# Together these limit the model size, and therefore its broadcast, to 64 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16

_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_BYTES = 4

# Witten-Bell smoothing spreads part of each language's probability mass uniformly to cover unseen
# n-grams. That fraction is estimated from the number of distinct n-grams, with this lower bound.
_MIN_UNSEEN_FRACTION = 0.05

# Knuth's 32-bit multiplicative hash constant.
_HASH_MULTIPLIER = np.uint32(2654435761)

_LETTERS_ONLY = bytes(
    byte if byte >= 128 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
)


def language_code(tag: Column) -> Column:
    """Extract the lowercase primary subtag from a tag like `pt-BR`, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(tag, r"^\s*([A-Za-z]+)", 1)), F.lit(""))


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model of log-likelihood ratios to random text, per hashed n-gram and language.

    The last column of `log_ratios` represents a uniform mixture of all languages.
    """

    languages: list[str]
    log_ratios: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, text_col: str = "text", language_col: str = "lang"
    ) -> "LanguageModel":
        """Train a model from n-gram counts, ignoring rows with no language or no letters."""
        labelled = docs.select(
            language_code(F.col(language_col)).alias("language"),
            null_to_empty(text_col).alias("text"),
        ).dropna()
        subtotals = labelled.mapInArrow(
            _count_ngrams, "language string, bucket bigint, n bigint"
        )
        totals = subtotals.groupBy("language", "bucket").agg(F.sum("n").alias("n"))
        with ScratchTable(totals, "gram-counts") as counts:
            language_rows = counts.select("language").distinct().take(MAX_LANGUAGES + 1)
            if len(language_rows) > MAX_LANGUAGES:
                raise ValueError(
                    f"{language_col} holds more than {MAX_LANGUAGES} languages"
                )
            languages = sorted(row.language for row in language_rows)
            position = F.array_position(
                F.lit(languages).cast("array<string>"), F.col("language")
            )
            entries = counts.select("bucket", position - 1, "n").toArrow().columns
        count_matrix = np.zeros((_BUCKETS, len(languages)))
        count_matrix[entries[0].to_numpy(), entries[1].to_numpy()] = entries[
            2
        ].to_numpy()
        n_total = count_matrix.sum(axis=0)
        n_distinct = np.count_nonzero(count_matrix, axis=0)
        unseen_fraction = np.maximum(
            n_distinct / (n_distinct + n_total), _MIN_UNSEEN_FRACTION
        )
        ratios = (
            1 - unseen_fraction
        ) * _BUCKETS * count_matrix / n_total + unseen_fraction
        mixture = ratios.mean(axis=1) if languages else np.ones(_BUCKETS)
        return cls(
            languages, np.log(np.column_stack([ratios, mixture])).astype(np.float32)
        )

    def with_evidence(self, df: DataFrame) -> DataFrame:
        """Replace `text`, which must be non-null, with an `evidence` array of language scores."""
        log_ratios = df.sparkSession.sparkContext.broadcast(self.log_ratios)

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            score = partial(_score_languages, log_ratios.value)
            for batch in slice_batches(batches):
                evidence = pa.array(
                    map(score, batch["text"].to_pylist()), pa.list_(pa.float32())
                )
                yield batch.drop_columns("text").append_column("evidence", evidence)

        result = df.drop("text").withColumn(
            "evidence", F.lit(None).cast("array<float>")
        )
        return df.mapInArrow(score_batches, result.schema)


def _score_languages(log_ratios: np.ndarray, text: str) -> np.ndarray | None:
    """Return per-language log-likelihood ratios, or None if no language or mixture outscores noise.

    The n-grams overlap, so the sum is scaled to count each byte once.
    """
    buckets = _ngram_buckets(text)
    if len(buckets) > _BUCKETS:
        scores = (
            np.bincount(buckets, minlength=_BUCKETS).astype(np.float32) @ log_ratios
        )
    else:
        scores = np.ones(len(buckets), np.float32) @ log_ratios.take(buckets, axis=0)
    return scores[:-1] / _NGRAM_BYTES if scores.max() > 0 else None


def _ngram_buckets(text: str) -> np.ndarray:
    """Hash n-grams to buckets. Digits, ASCII punctuation and whitespace only separate words."""
    text_bytes = np.frombuffer(
        b" %b " % text.lower().encode().translate(_LETTERS_ONLY), np.uint8
    )
    is_letter = text_bytes != ord(" ")
    padded = b"  " + text_bytes[1:][is_letter[1:] | is_letter[:-1]].tobytes()
    ngrams = np.ndarray(
        max(0, len(padded) - _NGRAM_BYTES + 1), "<u4", padded, strides=1
    )
    return ngrams * _HASH_MULTIPLIER >> np.uint32(32 - _BUCKET_BITS)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))

    def flush() -> Iterator[pa.RecordBatch]:
        while counts:
            language, histogram = counts.popitem()
            seen = np.flatnonzero(histogram)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(seen)),
                    "bucket": seen,
                    "n": histogram[seen],
                }
            )

    for batch in slice_batches(batches):
        for language, text in zip(
            batch["language"].to_pylist(), batch["text"].to_pylist()
        ):
            np.add.at(counts[language], _ngram_buckets(text), 1)
            if len(counts) > MAX_LANGUAGES:
                yield from flush()
    yield from flush()
