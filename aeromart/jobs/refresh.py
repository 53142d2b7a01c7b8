"""Incremental refresh of the stored mart from the flight change feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.jobs.mart import open_dated_mart, repartition_by_date
from aeromart.jobs.merging import APPLIED_BATCH_KEY, NO_BATCH, append_latest_updates
from aeromart.operators.skew import salted_join
from aeromart.plans.facts import apply_updates, booking_day, flight_day, latest_updates
from aeromart.plans.mart.combined import MART_INPUTS, mart_rows, mart_rows_on
from aeromart.sources import (
    ScratchTable,
    Source,
    Tables,
    Target,
    open_tables,
    open_target_folder,
    scratch_tables,
)
from aeromart.sources.batch_log import BATCH_COLUMN

# Join path from a flight to its bookings, as (join key, next table) pairs.
_FLIGHT_TO_BOOKING = (
    ("flight_id", "ticket_flights"),
    ("ticket_no", "tickets"),
    ("book_ref", "bookings"),
)


def mart_incremental_refresh(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Apply `flight_updates` to `aggregates_by_date`, overwriting only affected date partitions.

    If the table does not exist, it is first built from the `flights` snapshot. The latest updates
    are logged in `refreshed_flight_updates`, so a run only processes flights whose latest update
    has changed. The partitions and the last applied batch ID are committed atomically, so the job
    is safe to interrupt and rerun. A date with no remaining flights is removed.
    """
    tables = open_tables(spark, source).check([*MART_INPUTS, "flight_updates"])
    folder = open_target_folder(spark, target)
    table = open_dated_mart(spark, folder)
    log = folder.table(spark, "refreshed_flight_updates", BATCH_COLUMN)
    if not table.exists():
        table.replace(repartition_by_date(mart_rows(tables)))
    applied_batch = table.notes().get(APPLIED_BATCH_KEY, NO_BATCH)
    latest_batch = append_latest_updates(log, tables.flight_updates)
    if latest_batch == applied_batch:
        return table.read()

    updates = log.read()
    is_new = F.col(BATCH_COLUMN) > applied_batch
    baseline = apply_updates(tables.flights, latest_updates(updates.filter(~is_new)))
    dates = get_affected_dates(
        tables.with_tables(flights=baseline, flight_updates=updates.filter(is_new))
    )
    with ScratchTable(latest_updates(updates), "winning-updates") as latest:
        updated = tables.with_tables(flights=apply_updates(tables.flights, latest))
        with mart_rows_on(
            updated, lambda date_col: _is_in_dates(date_col, dates)
        ) as df:
            table.replace_partitions(
                repartition_by_date(df), dates, {APPLIED_BATCH_KEY: latest_batch}
            )
    return table.read()


def get_affected_dates(tables: Tables) -> set[date | None]:
    """Return the mart dates that the change feed can affect.

    These are the dates of every version of an updated flight, since the stored mart may reflect any
    of them, and the booking dates of flights that are inserted, deleted or change their departure
    airport. Only distinct dates are collected to the driver, so the result stays small.
    """
    updates = tables.flight_updates
    version_cols = ["flight_id", flight_day(), "departure_airport"]
    originals = tables.flights.join(updates.select("flight_id").distinct(), "flight_id")
    versions = updates.select(*version_cols, "is_deleted").unionByName(
        originals.select(*version_cols, F.lit(True).alias("is_original")),
        allowMissingColumns=True,
    )
    with scratch_tables("touched") as write_scratch:
        versions = write_scratch(versions)
        affected, dates = _get_flights_to_recount(versions), versions.select("date")
        # Materialize each key set so Spark knows its size and can broadcast it when it is small,
        # which avoids shuffling the next table.
        for join_key, table_name in _FLIGHT_TO_BOOKING:
            keys = write_scratch(affected.select(join_key).distinct())
            if keys.isEmpty():
                break
            affected = salted_join(tables[table_name], keys, [join_key], "left_semi")
        else:
            dates = dates.union(affected.select(booking_day()))
        return {day for (day,) in dates.distinct().collect()}


def _get_flights_to_recount(versions: DataFrame) -> DataFrame:
    is_inserted = F.count("is_original") == 0
    airport_changed = F.min("departure_airport") != F.max("departure_airport")
    return (
        versions.groupBy("flight_id")
        .agg((is_inserted | F.bool_or("is_deleted") | airport_changed).alias("recount"))
        .filter("recount")
    )


def _is_in_dates(date_col: Column, dates: set[date | None]) -> Column:
    matches_date = date_col.isin(sorted(dates - {None}))
    return matches_date | date_col.isNull() if None in dates else matches_date
