"""Executor-side shingling and HyperMinHash sketches (Yu and Weber, 2017).

The top bits of a shingle's hash select a bucket. Each bucket's minimum hash is compressed into a
16-bit register: the position of the leading 1 in the remaining bits, and the next 10 mantissa bits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aeromart.llm.batches import hash_strings, run_starts, sorted_distinct, split_words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")

# Register collision probability for two disjoint sets of equal size, times 2 ** MANTISSA_BITS.
_COLLISION_CONSTANT = 0.169919487159739

# A candidate pair is verified unless its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5

# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with at least one word but fewer than `width` produces a single shingle.
    """
    words, rows = split_words(pc.ascii_lower(texts))
    counts = np.bincount(rows, minlength=len(texts))

    # Zero-pad each text so that shingles do not cross document boundaries.
    padded = np.zeros(len(words) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(words)) + rows * width] = hash_strings(words.dictionary)[
        words.indices
    ]
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles = shingles * np.uint64(_GOLDEN) + padded[offset : offset - width]
    shingles = _mix_bits(shingles)

    starts = np.cumsum(counts + width) - counts - width
    lengths = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return [
        sorted_distinct(shingles[pos : pos + length])
        for pos, length in zip(starts, lengths)
    ]


def compute_sketches(hash_sets: list[np.ndarray]) -> list[bytes]:
    """Return a serialized sketch per set: its registers, then a bitmap of non-empty buckets.

    Empty buckets are filled by densification (Shrivastava, 2017), so short texts do not collide in
    an LSH band just because the same buckets are empty.
    """
    hashes = np.concatenate(hash_sets)
    set_indices = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    flat_indices = set_indices * BUCKETS + (
        hashes >> np.uint64(64 - BUCKET_BITS)
    ).astype(np.int64)
    min_indices = run_starts(flat_indices)

    # 52 bits fit exactly in a float64, so frexp gives the leading zero count and the mantissa.
    suffix = (hashes[min_indices] << np.uint64(BUCKET_BITS)) >> np.uint64(
        12
    ) | np.uint64(1)
    fraction, exponent = np.frexp(suffix.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(hash_sets), BUCKETS), REGISTER_DTYPE)
    registers.flat[flat_indices[min_indices]] = (
        53 - exponent
    ) << MANTISSA_BITS | mantissa

    packed = np.hstack(
        [_densify(registers).view(np.uint8), np.packbits(registers > 0, axis=1)]
    )
    return [row.tobytes() for row in packed]


@dataclass(frozen=True)
class Sketches:
    """A batch of sketches and the cardinalities of their sets."""

    registers: np.ndarray
    filled: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, sketches: list[bytes], sizes: list[int]) -> "Sketches":
        packed = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
        registers, filled = np.hsplit(packed, [BUCKETS * REGISTER_DTYPE.itemsize])
        filled = np.unpackbits(filled, axis=1).astype(bool)
        return cls(registers.copy().view(REGISTER_DTYPE), filled, np.array(sizes))

    def jaccard(
        self, index: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return collision-corrected Jaccard estimates and the number of buckets used for each."""
        both_filled = self.filled[candidates] & self.filled[index]
        n_used = (self.filled[candidates] | self.filled[index]).sum(axis=1)
        matches = (
            both_filled & (self.registers[candidates] == self.registers[index])
        ).sum(axis=1)
        ratio = self.sizes[candidates] / self.sizes[index]
        p_collide = (
            _COLLISION_CONSTANT * 4 * ratio / (1 + ratio) ** 2 / (1 << MANTISSA_BITS)
        )
        return (matches - p_collide * both_filled.sum(axis=1)) / (
            1 - p_collide
        ) / n_used, n_used

    def may_reach(
        self, index: int, candidates: np.ndarray, similarity: float
    ) -> np.ndarray:
        """Return a mask of `candidates` that may meet the `similarity` threshold with `index`."""
        estimate, n_used = self.jaccard(index, candidates)
        union_size = (self.sizes[candidates] + self.sizes[index]) / (1 + similarity)
        unsampled_fraction = np.clip(1 - n_used / union_size, 0, 1)
        std_error = np.sqrt(similarity * (1 - similarity) * unsampled_fraction / n_used)
        return estimate + 1 / n_used >= similarity - _STANDARD_ERRORS * std_error


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its probe sequence.

    Each bucket has its own probe sequence, which is the same for all sketches.
    """
    sort_keys = _mix_bits(
        np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64) * np.uint64(_GOLDEN)
    )
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in sort_keys.reshape(BUCKETS, BUCKETS).argsort(axis=0):
        fill_values = registers[rows, probes[buckets]]
        dense[rows, buckets] = fill_values
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * np.uint64(_MIX_1)
    values = (values ^ values >> np.uint64(27)) * np.uint64(_MIX_2)
    return values ^ values >> np.uint64(31)
