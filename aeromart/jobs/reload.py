"""Reload a date range of the mart in the catalog table that backs the dashboard."""

from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from aeromart.jobs.mart import repartition_by_date
from aeromart.plans.facts import apply_updates, latest_updates
from aeromart.plans.mart.combined import MART_INPUTS, mart_rows, mart_rows_on
from aeromart.plans.mart.counted import counted_for_corrections
from aeromart.sources import CatalogTable, ScratchTable, Source, open_tables
from aeromart.sources.scratch import scratch_folder


def reload_mart_days(
    spark: SparkSession,
    source: Source,
    table_name: str,
    first: date,
    last: date,
    location: str | None = None,
) -> DataFrame:
    """Recompute dates `first` through `last` in a catalog table, with the change feed applied.

    If the table does not exist, it is first built from the `flights` snapshot, partitioned by date.
    Rows with other or null dates are unchanged, and a date with no remaining flights is removed.
    An interrupted run leaves no partial partitions and is safe to rerun. New files are written
    under `location`, which defaults to the table's database. Returns the updated table.
    """
    _check_range(first, last)
    tables = open_tables(spark, source).check([*MART_INPUTS, "flight_updates"])
    mart = CatalogTable(spark, table_name, "date", location)
    if not mart.exists():
        mart.replace(repartition_by_date(mart_rows(tables)))

    dates = [first + timedelta(offset) for offset in range((last - first).days + 1)]
    with ScratchTable(
        latest_updates(tables.flight_updates), "winning-updates"
    ) as latest:
        updated = tables.with_tables(flights=apply_updates(tables.flights, latest))
        with mart_rows_on(
            updated, lambda date_col: date_col.between(first, last)
        ) as df:
            mart.replace_partitions(repartition_by_date(df), clear=dates)
    return mart.read()


def mart_catalog_reload(
    spark: SparkSession,
    source: Source,
    first: date = date(2024, 3, 1),
    last: date = date(2024, 3, 24),
) -> DataFrame:
    """Dry-run `reload_mart_days` by running it twice on a new table in a scratch location.

    Returns the final table, a preview of the dashboard table after a reload. Segment counts are
    computed once and shared by the initial load and both reloads. Each reload applies the change
    feed and recomputes its dates.
    """
    tables = open_tables(spark, source)
    location = scratch_folder(spark, "catalog").path
    table_name = f"aggregates_rehearsal_{uuid4().hex[:8]}"
    _check_range(first, last)
    with counted_for_corrections(
        tables.check([*MART_INPUTS, "flight_updates"])
    ) as preaggregated:
        reload_mart_days(spark, preaggregated, table_name, first, last, location)
        return reload_mart_days(spark, preaggregated, table_name, first, last, location)


def _check_range(first: date, last: date) -> None:
    if first > last:
        raise ValueError(f"the first day, {first}, is after the last, {last}")
