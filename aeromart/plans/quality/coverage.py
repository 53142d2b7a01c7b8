"""Reconciliation of mart counts against source row counts, by exclusion reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.plans.dimensions import with_airport_name
from aeromart.plans.facts import (
    booked_tickets,
    flight_day,
    sales_per_flight,
    segments_with_ticket,
    with_flight,
)
from aeromart.sources import Source, Tables, open_tables


def mart_coverage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the source rows included in and excluded from each mart count, by reason.

    For each `measure`, `source_rows` sums to the source table's row count, and the row whose `fate`
    is `counted` matches the mart column's total. Excluded rows get the first matching reason among
    `unknown_flight`, `unnamed_airport`, `no_date` and, for bookings, `no_flight_that_day`.
    """
    tables = open_tables(spark, source)
    flights = tables.flights.join(
        sales_per_flight(tables.ticket_flights), "flight_id", "full"
    )
    flight_coverage = (
        with_airport_name(flights.withColumn("date", flight_day()), tables)
        .groupBy(_exclusion_reason().otherwise("counted").alias("fate"))
        .agg(
            F.count("departure_airport").alias("num_of_flights"),
            F.sum("passengers").alias("num_of_passengers"),
        )
        .unpivot("fate", None, "measure", "source_rows")
    )
    audit = flight_coverage.filter(F.col("source_rows") > 0).unionByName(
        _booking_coverage(tables)
    )
    return audit.select("measure", "fate", "source_rows")


def _booking_coverage(tables: Tables) -> DataFrame:
    segments = segments_with_ticket(tables, booked_tickets(tables, "ticket_no"), "left")
    origins = tables.flights.select("flight_id", "departure_airport")
    segment_counts = (
        with_flight(segments, origins, tables, "left")
        .groupBy("date", "departure_airport")
        .agg(F.sum("copies").alias("segments"))
    )
    mart_keys = (
        with_airport_name(tables.flights, tables)
        .select(flight_day(), "airport", F.lit(True).alias("in_mart"))
        .distinct()
    )
    status = (
        _exclusion_reason()
        .when(F.isnull("in_mart"), "no_flight_that_day")
        .otherwise("counted")
    )
    return (
        with_airport_name(segment_counts, tables)
        .join(mart_keys, ["date", "airport"], "left")
        .groupBy(status.alias("fate"))
        .agg(
            F.lit("num_of_bookings").alias("measure"),
            F.sum("segments").alias("source_rows"),
        )
    )


def _exclusion_reason() -> Column:
    return (
        F.when(F.isnull("departure_airport"), "unknown_flight")
        .when(F.isnull("airport"), "unnamed_airport")
        .when(F.isnull("date"), "no_date")
    )
