"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

Based on Krell, Kosec, Perez and Fitzgibbon, Efficient Sequence Packing, 2021. Runtime depends on
the sequence capacity, not on the number of chunks.
"""

import math
from bisect import bisect_left, insort

import numpy as np

# Each entry is a pattern (the chunk lengths in one sequence) and the number of sequences using it.
Plan = list[tuple[tuple[int, ...], int]]

MAX_PATTERNS = 100_000
_SOLVER_STEPS = 300
_FIT_ROUNDS = 4


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Pack `histogram[n]` chunks of length n into sequences of up to `len(histogram) - 1` tokens.

    Counts for exact-fit patterns of up to three lengths are fitted and rounded, then refitted to
    the rounding residual. Any remaining chunks are packed with best-fit decreasing.
    """
    residual, plan = histogram.astype(np.int64), []
    for iteration in range(_FIT_ROUNDS):
        patterns = exact_fit_patterns(residual, iteration)
        plan += _round_pattern_counts(
            patterns, fit_pattern_counts(patterns, residual), residual
        )
    return plan + best_fit_decreasing(residual)


def exact_fit_patterns(histogram: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return columns of three observed lengths, in descending order, that sum to the capacity.

    A length of 0 means no chunk. Above `MAX_PATTERNS`, three-chunk patterns are sampled uniformly
    using `seed`. Sampling only limits the choice of patterns: every chunk is still packed.
    """
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True

    def get_second_lengths(longest: int) -> np.ndarray:
        space = capacity - longest
        second = np.arange((space + 1) // 2, min(longest, space) + 1)
        return second[is_present[second] & is_present[space - second]]

    lengths = np.flatnonzero(is_present)
    stride = (
        math.ceil(
            sum(len(get_second_lengths(first)) for first in lengths) / MAX_PATTERNS
        )
        or 1
    )
    rng = np.random.default_rng(seed)
    columns = []
    for first in lengths:
        second = get_second_lengths(first)
        third = capacity - first - second
        keep_mask = (third == 0) | (rng.integers(stride, size=len(second)) == 0)
        columns.append(
            np.stack([np.full_like(second, first), second, third])[:, keep_mask]
        )
    return np.ascontiguousarray(np.hstack(columns))


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern counts that minimize weighted squared error against the histogram.

    Uses accelerated projected gradient descent. Each length is weighted by the inverse of the
    number of patterns containing it, so one step size works for both rare and common lengths.
    """

    def to_histogram(counts: np.ndarray) -> np.ndarray:
        return sum(np.bincount(lengths, counts, len(histogram)) for lengths in patterns)

    counts = lookahead = np.zeros(patterns.shape[1])
    weights = 1 / np.maximum(to_histogram(counts + 1), 1) / len(patterns)
    weights[0] = 0
    for step in range(_SOLVER_STEPS):
        residual = weights * (histogram - to_histogram(lookahead))
        prev_counts, counts = counts, np.maximum(
            lookahead + sum(map(residual.take, patterns)), 0
        )
        lookahead = counts + step / (step + 3) * (counts - prev_counts)
    return counts


def _round_pattern_counts(
    patterns: np.ndarray, counts: np.ndarray, residual: np.ndarray
) -> Plan:
    """Round pattern counts to integers, carrying each fractional part to the next pattern.

    Counts are capped by the chunks left in `residual`, which is updated in place, longest first.
    """
    rounded = np.diff(np.round(np.cumsum(counts)), prepend=0).astype(np.int64)
    plan = []
    for i in np.flatnonzero(rounded)[::-1]:
        lengths = tuple(length for length in patterns[:, i].tolist() if length)
        n_sequences = int(
            min(rounded[i], *(residual[n] // lengths.count(n) for n in lengths))
        )
        if n_sequences:
            plan.append((lengths, n_sequences))
            for length in lengths:
                residual[length] -= n_sequences
    return plan


def best_fit_decreasing(histogram: np.ndarray) -> Plan:
    """Pack chunks longest first into the fullest sequence that fits, batching equal lengths."""
    capacity = len(histogram) - 1
    groups = [(capacity, (), int(histogram.sum()) + 1)]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            space, lengths, n_sequences = groups.pop(bisect_left(groups, (length,)))
            per_seq = min(space // length, remaining)
            n_filled = min(n_sequences, remaining // per_seq)
            insort(
                groups,
                (space - per_seq * length, lengths + (length,) * per_seq, n_filled),
            )
            if n_filled < n_sequences:
                insort(groups, (space, lengths, n_sequences - n_filled))
            remaining -= n_filled * per_seq
    return [(lengths, n_sequences) for _, lengths, n_sequences in groups if lengths]
