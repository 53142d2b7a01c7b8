"""Nightly job that ingests both feeds, then builds, validates and publishes the mart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import zero_if_null
from aeromart.jobs.booking_export import booking_export_load, get_latest_bookings
from aeromart.jobs.cleaning import (
    CLEAN_FLIGHTS,
    flight_validation,
    ticket_flights_without_repeats,
)
from aeromart.jobs.mart import MART_TABLE
from aeromart.plans.dimensions import with_airport_name
from aeromart.plans.facts import apply_updates, latest_updates, with_sales
from aeromart.plans.mart.combined import MART_INPUTS, mart_rows
from aeromart.session import run_concurrently
from aeromart.sources import (
    ScratchTable,
    Source,
    Tables,
    Target,
    open_tables,
    open_target,
)

_TOTALS = ("num_of_flights", "num_of_passengers")


class UnsoundMartError(RuntimeError):
    """The mart failed validation and was not published."""


def nightly_warehouse_run(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Ingest both feeds, clean the tables, and publish the mart as `aggregates` if it is valid.

    Flight updates are applied before validation, so an update can fix or invalidate a flight. The
    mart is built from `clean_flights`, `clean_bookings` and `distinct_ticket_flights`. Invalid
    records go to `quarantined_flights` and `rejected_export_lines` without failing the job. Every
    table is rebuilt from the source, so previous or interrupted runs do not affect the result.
    Readers see the previous mart until the new one passes validation. Returns the published mart.
    """
    tables = open_tables(spark, source).check(
        [*MART_INPUTS, "flight_updates", "booking_export"]
    )
    store = open_target(spark, target)

    def flights() -> DataFrame:
        with ScratchTable(
            latest_updates(tables.flight_updates), "winning-updates"
        ) as latest:
            updated = apply_updates(tables.flights, latest)
            flight_validation(spark, tables.with_tables(flights=updated), store)
        return store.read_as(spark, CLEAN_FLIGHTS, tables.flights.schema)

    def bookings() -> DataFrame:
        booking_export_load(spark, tables, store)
        upserts = get_latest_bookings(tables.booking_export)
        unchanged = tables.bookings.join(upserts, "book_ref", "left_anti")
        return store.replace(unchanged.unionByName(upserts), "clean_bookings")

    def ticket_flights() -> DataFrame:
        return ticket_flights_without_repeats(spark, tables, store)

    steps = (flights, bookings, ticket_flights)
    results = run_concurrently(spark, lambda step: (step.__name__, step()), steps)
    cleaned = tables.with_tables(**dict(results))
    return store.replace(
        mart_rows(cleaned), MART_TABLE, partial(check_mart, tables=cleaned)
    )


def check_mart(mart: DataFrame, tables: Tables) -> None:
    """Raise UnsoundMartError on duplicate keys or totals that do not reconcile with `tables`."""
    if duplicate := mart.groupBy("date", "airport").count().filter("count > 1").first():
        raise UnsoundMartError(
            f"{duplicate.airport} has several rows on {duplicate.date}"
        )
    flights = with_airport_name(
        with_sales(tables.flights, tables.ticket_flights), tables
    )
    eligible_flights = flights.dropna(subset=["airport", "scheduled_departure"])
    expected = eligible_flights.agg(
        F.count("*"), zero_if_null(F.sum("passengers"))
    ).first()
    actual = mart.agg(*[zero_if_null(F.sum(metric)) for metric in _TOTALS]).first()
    for metric, actual_total, expected_total in zip(_TOTALS, actual, expected):
        if actual_total != expected_total:
            raise UnsoundMartError(
                f"{metric} adds up to {actual_total}, not {expected_total}"
            )
