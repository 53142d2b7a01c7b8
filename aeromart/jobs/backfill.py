"""Resumable, idempotent backfill of the mart, committed one month at a time."""

from calendar import monthrange
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import month_start
from aeromart.jobs.mart import open_dated_mart, repartition_by_date
from aeromart.jobs.merging import APPLIED_BATCH_KEY, NO_BATCH
from aeromart.plans.mart.combined import MART_INPUTS, mart_rows, mart_rows_on
from aeromart.plans.mart.counted import counted_segments
from aeromart.sources import (
    CatalogTable,
    ScratchTable,
    Source,
    Tables,
    Target,
    VersionedTable,
    open_tables,
    open_target,
)

FINISHED_UNITS_KEY = "finished_units"

Mart = VersionedTable | CatalogTable


@dataclass(frozen=True)
class BackfillUnit:
    """The scope of one commit: a date range within a month or, if unset, rows with a null date."""

    first: date | None = None
    last: date | None = None

    def __str__(self) -> str:
        return f"{self.first}..{self.last}" if self.first else "undated"

    def holds(self, day: Column) -> Column:
        return day.between(self.first, self.last) if self.first else day.isNull()

    def days(self) -> list[date | None]:
        if not self.first:
            return [None]
        num_days = (self.last - self.first).days + 1
        return [self.first + timedelta(offset) for offset in range(num_days)]


def backfill_mart(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    first: date | None = None,
    last: date | None = None,
    reload: bool = False,
    stop_after: int | None = None,
    months_per_pass: int = 12,
) -> DataFrame:
    """Backfill `aggregates_by_date` from `first` to `last` and return the table.

    Months are loaded oldest first, followed by rows with a null date if `last` is not set. Each
    month is committed atomically with its completion marker, so a rerun skips exactly the finished
    months. With `reload`, they are loaded again, overwriting only their date partitions.
    `stop_after` limits the number of months per run, e.g. to fit a maintenance window.

    Segments have no date column, so computing any month requires a full scan. Several months are
    therefore computed in one pass and then committed individually.
    """
    if first and last and first > last:
        raise ValueError(f"the first day, {first}, is after the last, {last}")
    tables = open_tables(spark, source).check(MART_INPUTS)
    table = open_dated_mart(spark, target)
    finished_units = _get_finished_units(table)
    units = _plan_units(tables, table, first, last)
    pending_units = [
        unit for unit in units if reload or str(unit) not in finished_units
    ][:stop_after]

    for start in range(0, len(pending_units), months_per_pass):
        _load(tables, table, pending_units[start : start + months_per_pass])
    if not table.exists():
        table.create(mart_rows(tables).schema)
    return table.read()


def mart_backfill_with_restart(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Simulate recovery: stop a backfill after one month, resume it, then reload that month.

    Returns the final table, which must match the result of an uninterrupted run. The three runs
    share precomputed segment counts. Each computes its own months from those counts and reads
    backfill progress only from the target.
    """
    tables = open_tables(spark, source)
    store = open_target(spark, target)
    with counted_segments(tables.check(MART_INPUTS)) as preaggregated_tables:
        backfill_mart(spark, preaggregated_tables, store, stop_after=1)
        backfill_mart(spark, preaggregated_tables, store)
        return backfill_mart(
            spark, preaggregated_tables, store, reload=True, stop_after=1
        )


def _plan_units(
    tables: Tables, table: Mart, first: date | None, last: date | None
) -> list[BackfillUnit]:
    """Plan a unit for each month in range with flights or existing, possibly stale, partitions."""
    source_months = (
        tables.flights.select(month_start("scheduled_departure")).distinct().collect()
    )
    target_months = [
        day and date.fromisoformat(day).replace(day=1) for day in table.partitions()
    ]
    months = {month for (month,) in source_months} | set(target_months)
    units = []
    for month in sorted(months - {None}):
        month_end = month.replace(day=monthrange(month.year, month.month)[1])
        unit = BackfillUnit(
            max(month, first or month), min(month_end, last or month_end)
        )
        if unit.first <= unit.last:
            units.append(unit)
    if None in months and last is None:
        units.append(BackfillUnit())
    return units


def _load(tables: Tables, table: Mart, units: list[BackfillUnit]) -> None:
    """Compute the units in one pass and commit each with its completion marker.

    The rewritten partitions no longer reflect the change feed, so the applied batch is reset to
    make the next refresh replay the whole feed.
    """
    with (
        mart_rows_on(tables, partial(_in_any_unit, units)) as lazy_df,
        (
            ScratchTable(lazy_df, "backfill")
            if len(units) > 1
            else nullcontext(lazy_df)
        ) as mart_df,
    ):
        for unit in units:
            table.replace_partitions(
                repartition_by_date(mart_df.filter(unit.holds(F.col("date")))),
                clear=unit.days(),
                notes={
                    FINISHED_UNITS_KEY: sorted(
                        _get_finished_units(table) | {str(unit)}
                    ),
                    APPLIED_BATCH_KEY: NO_BATCH,
                },
            )


def _get_finished_units(table: Mart) -> set[str]:
    return set(table.notes().get(FINISHED_UNITS_KEY, []))


def _in_any_unit(units: list[BackfillUnit], day: Column) -> Column:
    return reduce(or_, [unit.holds(day) for unit in units])
