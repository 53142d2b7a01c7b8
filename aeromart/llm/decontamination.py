"""Detect and remove benchmark contamination in training text using n-gram matching.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
an n-gram of `width` words from a benchmark item, or the whole item if it is shorter. Window hashes
are broadcast and joined map-side against every word position in the corpus. Each hash match is then
verified against the actual words, and only verified hits are shuffled.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.expressions import (
    ascii_lower,
    bind,
    null_to_empty,
    enumerate_char_class,
)
from aeromart.llm.findings import join_findings, row_key, temp_column_name
from aeromart.sources import materialize, scratch_tables

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 128 * 1024 * 1024

_SEPARATORS = enumerate_char_class(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)
_WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]*"

# Overhead per word or item ID in a broadcast row, excluding the string data.
_ELEMENT_BYTES = 16


class Contamination:
    """Detects benchmark passages in `docs` once, so they can be reported or removed.

    Null and empty texts have no words, in both documents and benchmark items. An item with a null
    ID still matches but is not listed, and a duplicate item is listed once. Each row of `docs` is
    matched on its own text, even if IDs are null or duplicated. An empty benchmark matches nothing,
    and empty input gives empty output. Texts are never truncated. Input columns are preserved,
    whatever their names, unless an output column overwrites them.

    The total size of the windows is estimated first. If it exceeds `max_broadcast_bytes`, they are
    split into chunks of about that size and the corpus is scanned once per chunk.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        width: int = WINDOW_WORDS,
        id_col: str = "doc_id",
        text_col: str = "text",
        item_id_col: str = "item_id",
        item_text_col: str = "text",
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        if width < 1:
            raise ValueError("a window needs at least one word")
        self._docs = docs
        self._text_col = text_col
        self._key = row_key(id_col, text_col)
        corpus = docs.select(self._key.alias("key"), _tokenize(text_col).alias("words"))
        items = benchmark.select(
            F.col(item_id_col).alias("item"), _tokenize(item_text_col).alias("words")
        )
        self._passages = _passages(
            corpus, _build_windows(items, width), max_broadcast_bytes
        )

    def report(self) -> DataFrame:
        """Return all rows with `n_words`, `n_hit`, sorted `item_ids` and `passages` added.

        A passage is a maximal run of matched words. `start` is a zero-based word index and `end`
        is exclusive.
        """
        n_words = F.regexp_count(null_to_empty(self._text_col), F.lit(_WORD))
        return join_findings(
            self._docs.withColumn("n_words", n_words.cast("long")),
            self._key,
            self._passages,
            lambda finding: {
                "n_hit": F.coalesce(finding["n_hit"], F.lit(0)).cast("long"),
                "item_ids": F.coalesce(finding["item_ids"], F.array()),
                "passages": F.coalesce(finding["passages"], F.array()),
            },
        )

    def without_documents(self) -> DataFrame:
        """Return only the uncontaminated rows, unchanged."""
        clean_col = temp_column_name("clean")
        hits = self._passages.select("key", "n_hit")
        flagged = join_findings(
            self._docs, self._key, hits, lambda hit: {clean_col: hit.isNull()}
        )
        return flagged.filter(clean_col).drop(clean_col)

    def without_passages(self) -> DataFrame:
        """Return all rows, with matched words and their trailing separators removed."""
        text_col = self._text_col
        return join_findings(
            self._docs,
            self._key,
            self._passages,
            lambda finding: {
                text_col: _remove_passages(F.col(text_col), finding["passages"])
            },
        )


def _tokenize(text_col: str) -> Column:
    # `bind` also acts as a whole-stage codegen boundary, so a row's other columns are evaluated
    # once rather than once per word position.
    lowercased = ascii_lower(null_to_empty(text_col))
    return bind(lowercased, lambda text: F.regexp_extract_all(text, F.lit(_WORD), 0))


def _build_windows(items: DataFrame, width: int) -> DataFrame:
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", F.col("start"), width).alias("window"))
        .agg(F.collect_set("item").alias("items"))
    )


def _passages(
    corpus: DataFrame, windows: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return a materialized DataFrame with one row per contaminated document."""
    text_bytes = F.octet_length(
        F.concat_ws("", "window", F.col("items").cast("array<string>"))
    )
    row_bytes = text_bytes + _ELEMENT_BYTES * (F.size("window") + F.size("items"))
    with scratch_tables("decontamination") as write_scratch:
        windows = write_scratch(windows)
        min_width, total_bytes = windows.agg(
            F.min(F.size("window")), F.sum(row_bytes)
        ).first()
        num_chunks = math.ceil((total_bytes or 1) / max_broadcast_bytes)
        chunk_id = F.pmod(F.xxhash64("window"), F.lit(num_chunks))
        hits = [
            write_scratch(
                _find_hits(corpus, windows.filter(chunk_id == i), min_width or 1)
            )
            for i in range(num_chunks)
        ]
        return materialize(_merge_hits(reduce(DataFrame.union, hits)), "passages")


def _find_hits(corpus: DataFrame, windows: DataFrame, min_width: int) -> DataFrame:
    """Return the verified occurrences of `windows` in `corpus`.

    Only the first `min_width` words of each window are hashed, so one lookup per position covers
    windows of every length.
    """

    def hash_prefix(words_col: str, start: Column) -> Column:
        return F.xxhash64(
            *[F.get(words_col, start + offset) for offset in range(min_width)]
        )

    prefix_hashes = windows.select(
        hash_prefix("window", F.lit(0)).alias("opening"),
        F.size("window").alias("length"),
    ).distinct()
    return (
        corpus.select("*", F.posexplode_outer("words").alias("start", "word"))
        .withColumn("opening", hash_prefix("words", F.col("start")))
        .join(F.broadcast(prefix_hashes), "opening")
        .withColumn("window", F.slice("words", F.col("start") + 1, F.col("length")))
        .join(F.broadcast(windows), "window")
        .select("key", "start", F.size("window").alias("length"), "items")
    )


def _merge_hits(hits: DataFrame) -> DataFrame:
    def collect_union(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    docs = hits.groupBy("key").agg(
        collect_union(positions).alias("hit"),
        collect_union(F.col("items")).alias("item_ids"),
    )
    starts = F.filter("hit", lambda pos, i: ~F.get("hit", i - 1).eqNullSafe(pos - 1))
    ends = F.filter("hit", lambda pos, i: ~F.get("hit", i + 1).eqNullSafe(pos + 1))
    passages = F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return docs.select(
        "key", F.size("hit").alias("n_hit"), "item_ids", passages.alias("passages")
    )


def _remove_passages(text: Column, passages: Column) -> Column:
    def concat_unmatched(words: Column) -> Column:
        starts = F.array_prepend(passages["end"], 0)
        ends = F.array_append(passages["start"], F.size(words))
        slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(slices), "")

    unmatched_text = bind(
        F.regexp_extract_all(text, F.lit(_WORD + _GAP), 0), concat_unmatched
    )
    cleaned_text = F.concat(F.regexp_extract(text, _GAP, 0), unmatched_text)
    return F.when(passages.isNull(), text).otherwise(cleaned_text)
