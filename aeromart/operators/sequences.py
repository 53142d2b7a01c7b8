"""Window functions over ordered groups, any of which may be too large for one task.

Non-hot groups use a standard window. Hot groups are range-partitioned into consecutive slices.
The same window runs on each slice independently, and a second window over one summary row per
slice supplies the values carried over from preceding or following slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from aeromart.functions.columns import ColumnOrName
from aeromart.operators.sizes import broadcast_if_small
from aeromart.operators.skew import Probe, find_hot_keys
from aeromart.sources import materialize
from aeromart.sources.scratch import shared_folder

SLICE = "slice_no"

# Spark's fast sort path compares an 8-byte key prefix, which long keys often share. Sorting by a
# hash of the group key first avoids these prefix collisions.
GROUP_HASH = "group_hash"


@dataclass(frozen=True)
class Scan:
    """A window function and the logic to carry its result across slice boundaries."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag_scan(*columns: ColumnOrName) -> Scan:
    """Build a scan for the previous row's `columns` as a struct; null in a group's first row."""
    value = F.struct(*columns)
    return Scan(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        carried=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def lead_scan(*columns: ColumnOrName) -> Scan:
    """Build a scan for the next row's `columns` as a struct; null in a group's last row."""
    value = F.struct(*columns)
    return Scan(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        carried=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


def running_total(value: ColumnOrName) -> Scan:
    """Build a scan for the cumulative sum of `value`, including the current row."""
    return _cumulative_scan(
        F.sum, value, lambda local, carry: F.coalesce(local + carry, local, carry)
    )


def running_minimum(value: ColumnOrName) -> Scan:
    """Build a scan for the cumulative minimum of `value`, including the current row."""
    return _cumulative_scan(F.min, value, F.least)


def preceding_maximum(value: ColumnOrName) -> Scan:
    """Build a scan for the maximum `value` over preceding rows; null in a group's first row."""
    return _cumulative_scan(F.max, value, F.greatest, end=-1)


def _cumulative_scan(
    aggregate: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
    combine: Callable[[Column, Column], Column],
    end: int = Window.currentRow,
) -> Scan:
    start = Window.unboundedPreceding
    return Scan(
        within=lambda window: aggregate(value).over(window.rowsBetween(start, end)),
        summary=lambda sort_key: aggregate(value),
        carried=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(start, -1)
        ),
        combine=combine,
    )


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by `keys` and sorted ascending by `order`, which must be unique per group."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        probe: DataFrame | Probe | None = None,
        drop_copies: bool = False,
        tasks: int | None = None,
    ) -> "Sequences":
        """Partition `df` by `keys`, splitting hot groups into slices.

        `probe` is a cheaper DataFrame to use for hot key detection. `drop_copies` deduplicates
        rows using the window's sort order, avoiding the extra shuffle of `distinct`. `tasks` fixes
        the partition count for non-hot groups, which stops adaptive execution from coalescing them.
        """
        # Only hot groups are materialized, but a missing folder should fail small test runs too.
        shared_folder(df.sparkSession)
        hot_keys = find_hot_keys(df if probe is None else probe, keys)
        sliced = None
        if hot_keys:
            hot_df = df.join(hot_keys.table, list(keys), "left_semi")
            df = df.join(hot_keys.table, list(keys), "left_anti")
            sliced = _assign_slices(
                hot_df.distinct() if drop_copies else hot_df,
                hot_keys.tasks,
                keys,
                order_by,
            )
        df = df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
        non_hot_df = df.withColumn(GROUP_HASH, F.xxhash64(*keys))
        sequences = cls(keys, order_by, non_hot_df, sliced)
        return sequences._without_copies() if drop_copies else sequences

    def scan(self, **scans: Scan) -> "Sequences":
        """Add one column per scan. Scans that depend on these columns need a separate call."""
        columns = {name: scan.within(self._window()) for name, scan in scans.items()}
        sliced = None if self.sliced is None else self._scan_slices(scans)
        return replace(self, ordinary=self.ordinary.withColumns(columns), sliced=sliced)

    def widen(self, add_columns: Callable[[DataFrame], DataFrame]) -> "Sequences":
        """Add row-level derived columns after partitioning, to keep them out of the shuffle."""
        sliced = None if self.sliced is None else add_columns(self.sliced)
        return replace(self, ordinary=add_columns(self.ordinary), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added by scans."""
        non_hot_df = self.ordinary.drop(GROUP_HASH)
        return (
            non_hot_df
            if self.sliced is None
            else non_hot_df.unionByName(self.sliced.drop(SLICE))
        )

    def summarize(self, subgroup_keys: Sequence[str], *aggregates: Column) -> DataFrame:
        """Aggregate by the group keys and `subgroup_keys` without reshuffling non-hot groups."""
        non_hot_groups = self.ordinary.groupBy(GROUP_HASH, *self.keys, *subgroup_keys)
        summaries = non_hot_groups.agg(*aggregates).drop(GROUP_HASH)
        if self.sliced is None:
            return summaries
        return summaries.unionByName(
            self.sliced.groupBy(*self.keys, *subgroup_keys).agg(*aggregates)
        )

    def fold(self, merge: Callable[[GroupedData], DataFrame]) -> DataFrame:
        """Reduce each group to one row with `merge`.

        `merge` must combine consecutive rows into one row that can be merged again. Hot groups are
        pre-aggregated per slice, so no single task processes a whole hot group.
        """
        merged_groups = merge(self.ordinary.groupBy(GROUP_HASH, *self.keys)).drop(
            GROUP_HASH
        )
        if self.sliced is None:
            return merged_groups
        merged_slices = merge(self.sliced.groupBy(*self.keys, SLICE))
        return merged_groups.unionByName(merge(merged_slices.groupBy(*self.keys)))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(GROUP_HASH, *self.keys).orderBy(*self.order)

    def _without_copies(self) -> "Sequences":
        is_first = F.row_number().over(self._window()) == F.rank().over(self._window())
        deduplicated = (
            self.ordinary.withColumn("is_first", is_first)
            .filter("is_first")
            .drop("is_first")
        )
        return replace(self, ordinary=deduplicated)

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        slice_key = [*self.keys, SLICE]
        sort_key = F.struct(*self.order)
        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        group_window = Window.partitionBy(*self.keys).orderBy(SLICE)

        summaries = self.sliced.groupBy(slice_key).agg(
            *[scan.summary(sort_key).alias(name) for name, scan in scans.items()]
        )
        carry_cols = [
            scan.carried(name, group_window).alias(name) for name, scan in scans.items()
        ]
        carry_df = summaries.select(*slice_key, F.struct(*carry_cols).alias("carried"))
        carry_df = materialize(carry_df, "carries")
        columns = {
            name: scan.combine(scan.within(slice_window), F.col("carried")[name])
            for name, scan in scans.items()
        }
        joined = self.sliced.join(broadcast_if_small(carry_df), slice_key)
        return joined.withColumns(columns).drop("carried")


def _assign_slices(
    df: DataFrame, num_slices: int, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition `df` and materialize the slice IDs, as each run resamples range bounds."""
    partitioned = df.repartitionByRange(num_slices, *keys, *order_by)
    return materialize(partitioned.withColumn(SLICE, F.spark_partition_id()), "slices")
