"""Executor-side helpers for processing Arrow batches of text in size-bounded slices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1024 * 1024

# Fixed per-row overhead added to the text size, so slices of empty strings are bounded too.
_ROW_BYTES = 1024


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `SLICE_BYTES` of `text`, which must not be null."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        starts = run_starts(np.cumsum(sizes) // SLICE_BYTES)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on hashes."""
    values = np.sort(values)
    return values[run_starts(values)]


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split `texts` on ASCII whitespace, and return the words and the row index of each."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten()
    is_word = pc.not_equal(words, "")
    row_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return words.filter(is_word).dictionary_encode(), row_indices


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array(
        [xxhash.xxh3_64_intdigest(value, seed) for value in values], np.uint64
    )
