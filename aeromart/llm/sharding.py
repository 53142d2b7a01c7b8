"""Range-partition records by key into size-balanced shards, using sampled splitters.

Records are ordered by key, then by a hash of their id. Quantiles of a size-weighted sample split
that order into many ranges, whose sizes are then computed exactly. A range that is oversized or
straddles an ideal shard boundary is resampled and split again. Shards consist of consecutive whole
ranges, so no task handles more than a range, and the result does not depend on the random samples.
"""

import math
from bisect import bisect_right
from dataclasses import dataclass
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.llm.expressions import array_literal, count_at_most
from aeromart.llm.findings import temp_column_name
from aeromart.operators.sizes import shuffle_partitions
from aeromart.sources import ScratchTable, materialize

# Limit what is collected to the driver: a few ranges per shard or task, and a few samples per range.
_RANGES_PER_SHARD = 16
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 8
_SPLITS_AT_SHARD_BOUNDARY = 128

# A range is oversized if it exceeds this multiple of the average size or row count.
_MAX_LOAD_FACTOR = 3

# Tiebreakers use 63 bits, so these sentinels sort before and after every record with a given key.
_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1

Position = tuple[int | str | None, int]


@dataclass(frozen=True)
class _Range:
    first: Position
    last: Position
    rows: int
    size: int
    size_before: int

    @property
    def is_one_row_repeated(self) -> bool:
        return self.rows > 1 and self.first == self.last


def assign_shards(
    records: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    id_col: str = "doc_id",
    boundary_tolerance: float = 0.03,
) -> DataFrame:
    """Assign each row a zero-based `shard` and `slot`. Slots are contiguous and in key order.

    `key` is an integer or string column, sorted nulls first. A shard ends at the record nearest its
    ideal boundary. Records with equal keys stay together unless that would move the boundary by
    more than `boundary_tolerance` of a shard's size, so a hot key with a third of all records spans
    several shards.

    A size that is null or below 1 counts as 1. Rows with the same key and id, including nulls, get
    consecutive slots in one shard. If they would fill more than one range, all records are first
    materialized with unique row ids, which are used instead. Small inputs may leave shards empty,
    and empty input gives empty output. Existing `shard` or `slot` columns are replaced. `records`
    is read twice and must be deterministic.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    position = F.struct(
        key.alias("key"), F.shiftright(F.xxhash64(id_col), 1).alias("tie")
    )
    weight = F.greatest(size.cast("long"), F.lit(1))
    keys = records.select(position.alias("position"), weight.alias("size"))
    n_target_ranges = max(
        _RANGES_PER_SHARD * n_shards,
        _RANGES_PER_TASK * shuffle_partitions(keys.sparkSession),
    )
    with ScratchTable(keys, "shard-keys") as stored_keys:
        ranges = _refine_ranges(stored_keys, n_shards, n_target_ranges)
    if any(
        r.is_one_row_repeated and load > 1
        for r, load in zip(ranges, _load_factors(ranges, n_target_ranges))
    ):
        return _assign_shards_with_row_ids(
            records, n_shards, key, size, boundary_tolerance
        )

    range_col = temp_column_name("range")
    layout = _assign_ranges_to_shards(ranges, n_shards, boundary_tolerance)
    assignment = F.get(
        array_literal(layout, "array<struct<shard: int, slot: bigint>>"),
        F.col(range_col),
    )
    offset = F.row_number().over(Window.partitionBy(range_col).orderBy(position)) - 1
    indexed = records.withColumn(
        range_col, _range_index(position, [r.first for r in ranges], keys)
    )
    sharded = indexed.withColumns(
        {"shard": assignment["shard"], "slot": assignment["slot"] + offset}
    )
    return sharded.drop(range_col)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` to a new folder, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _assign_shards_with_row_ids(
    records: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    boundary_tolerance: float,
) -> DataFrame:
    """Distinguish duplicate rows with generated ids, materialized to stay stable on task retries."""
    temp_cols = key_col, size_col, row_id_col = [
        temp_column_name(name) for name in ("key", "size", "serial")
    ]
    columns = dict(zip(temp_cols, (key, size, F.monotonically_increasing_id())))
    with_ids = materialize(records.withColumns(columns), "numbered-records")
    sharded = assign_shards(
        with_ids,
        n_shards,
        F.col(key_col),
        F.col(size_col),
        row_id_col,
        boundary_tolerance,
    )
    return sharded.drop(*temp_cols)


def _refine_ranges(
    keys: DataFrame, n_shards: int, n_target_ranges: int
) -> list[_Range]:
    """Split ranges until none is oversized and the record at each ideal boundary is isolated."""
    splitters: set[Position] = set()
    for attempt in count():
        ranges = _compute_range_stats(keys, sorted(splitters, key=_sort_key))
        if not ranges:
            return ranges
        offsets = [r.size_before for r in ranges]
        boundary_indices = {
            bisect_right(offsets, end) - 1
            for end in _ideal_shard_boundaries(ranges, n_shards)
        }
        split_counts = _plan_split_counts(ranges, n_target_ranges, boundary_indices)
        candidates = (
            _sample_splitters(keys, ranges, split_counts, attempt)
            if any(split_counts)
            else set()
        )
        candidates |= {
            (ranges[idx].first[0], tie)
            for idx in boundary_indices
            for tie in (_BEFORE_ALL, _AFTER_ALL)
        }
        if candidates <= splitters:
            return ranges
        splitters |= candidates


def _compute_range_stats(keys: DataFrame, splitters: list[Position]) -> list[_Range]:
    """Return the bounds, row count and size of each non-empty range, in order."""
    stats = keys.groupBy(
        _range_index(F.col("position"), splitters, keys).alias("number")
    ).agg(F.min("position"), F.max("position"), F.count("*"), F.sum("size"))
    ranges, size_before = [], 0
    for _, first, last, n_rows, size in sorted(stats.collect()):
        ranges.append(_Range(tuple(first), tuple(last), n_rows, size, size_before))
        size_before += size
    return ranges


def _load_factors(ranges: list[_Range], n_target_ranges: int) -> list[int]:
    """Return each range's load relative to an even split, by rows or size, whichever is higher."""
    total_rows = sum(r.rows for r in ranges)
    total_size = sum(r.size for r in ranges)
    return [
        math.ceil(n_target_ranges * max(r.rows / total_rows, r.size / total_size))
        for r in ranges
    ]


def _plan_split_counts(
    ranges: list[_Range], n_target_ranges: int, boundary_indices: set[int]
) -> list[int]:
    """Return the number of subranges to split each range into, or 0 to leave it unchanged."""

    def get_split_count(idx: int, load: int) -> int:
        if ranges[idx].first == ranges[idx].last:
            return 0
        if idx in boundary_indices:
            return max(load, _SPLITS_AT_SHARD_BOUNDARY)
        return load if load > _MAX_LOAD_FACTOR else 0

    return [
        get_split_count(idx, load)
        for idx, load in enumerate(_load_factors(ranges, n_target_ranges))
    ]


def _sample_splitters(
    keys: DataFrame, ranges: list[_Range], split_counts: list[int], seed: int
) -> set[Position]:
    """Choose splitters from the quantiles of a size-weighted sample of each range."""
    rates = [
        _SAMPLES_PER_RANGE * n_splits / r.size
        for r, n_splits in zip(ranges, split_counts)
    ]
    probability = F.get(array_literal(rates, "array<double>"), F.col("number")) * F.col(
        "size"
    )
    range_idx = _range_index(F.col("position"), [r.first for r in ranges], keys)
    sampled_rows = (
        keys.withColumn("number", range_idx)
        .filter(F.rand(seed) < probability)
        .collect()
    )
    sampled_rows.sort(key=lambda row: _sort_key(row.position))

    # Splitting off a range's first record guarantees progress even if it dominates the sample.
    ranges_to_split = [r for r, n_splits in zip(ranges, split_counts) if n_splits]
    splitters = {(r.first[0], r.first[1] + 1) for r in ranges_to_split}
    for idx, rows in groupby(sampled_rows, lambda row: row.number):
        sample = [tuple(row.position) for row in rows]
        splitters.update(sample[:: max(1, len(sample) // split_counts[idx])])
    return splitters


def _assign_ranges_to_shards(
    ranges: list[_Range], n_shards: int, boundary_tolerance: float
) -> list[dict]:
    """Return the shard of each range and the slot of its first record."""
    total_size = sum(r.size for r in ranges)
    offsets = [*(r.size_before for r in ranges), total_size]
    adjacent_pairs = zip(ranges, ranges[1:])
    key_boundaries = [
        0,
        *(b.size_before for a, b in adjacent_pairs if a.last[0] != b.first[0]),
        total_size,
    ]

    def snap_boundary(ideal: float) -> int:
        end = _nearest(key_boundaries, ideal)
        return (
            end
            if abs(end - ideal) <= boundary_tolerance * total_size / n_shards
            else _nearest(offsets, ideal)
        )

    shard_boundaries = sorted(
        snap_boundary(ideal) for ideal in _ideal_shard_boundaries(ranges, n_shards)
    )
    layout, row_counts = [], [0] * n_shards
    for r in ranges:
        shard = bisect_right(shard_boundaries, r.size_before)
        layout.append({"shard": shard, "slot": row_counts[shard]})
        row_counts[shard] += r.rows
    return layout


def _ideal_shard_boundaries(ranges: list[_Range], n_shards: int) -> list[float]:
    total_size = sum(r.size for r in ranges)
    return [total_size * shard / n_shards for shard in range(1, n_shards)]


def _nearest(sorted_offsets: list[int], value: float) -> int:
    idx = bisect_right(sorted_offsets, value)
    return min(
        sorted_offsets[max(0, idx - 1) : idx + 1],
        key=lambda offset: abs(offset - value),
    )


def _sort_key(position: Position) -> tuple:
    """Return a Python sort key that matches Spark's nulls-first ordering of positions."""
    return position[0] is not None, *position


def _range_index(position: Column, starts: list[Position], keys: DataFrame) -> Column:
    """Return the index of the last entry in `starts` that is at or before `position`."""
    data_type = f"array<{keys.schema['position'].dataType.simpleString()}>"
    bounds = array_literal([{"key": key, "tie": tie} for key, tie in starts], data_type)
    return count_at_most(bounds, position) - 1
