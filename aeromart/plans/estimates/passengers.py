"""Approximate distinct passenger counts using HyperLogLog sketches.

Sketches are mergeable, so totals and sliding windows are derived from the finest-grain sketches
without a second pass over the tickets, and counting never requires shuffling passenger ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import month_start
from aeromart.plans.facts import (
    booked_tickets,
    has_passenger_id,
    has_scheduled_departure,
    segments_with_ticket,
    ticket_holders,
    with_flight,
)
from aeromart.sources import Source, open_tables

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
ACTIVE_WINDOW_DAYS = 30


def approx_distinct_passengers_per_airport(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Estimate distinct passengers per departure airport and month; a null month is the total."""
    tables = open_tables(spark, source)
    flights = tables.flights.filter(has_scheduled_departure()).select(
        "flight_id",
        "departure_airport",
        month_start("scheduled_departure").alias("month"),
    )
    keys = ["departure_airport", "month"]
    return (
        with_flight(
            segments_with_ticket(tables, ticket_holders(tables)), flights, tables
        )
        .groupBy(keys)
        .agg(_passenger_sketch())
        .groupingSets([keys, ["departure_airport"]], *keys)
        .agg(_estimate_distinct_count().alias("passengers"))
    )


def approx_active_passengers_30_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return rolling 30-day ticket counts and approximate distinct passengers per booking day."""
    daily = (
        booked_tickets(open_tables(spark, source), "passenger_id")
        .filter(has_passenger_id())
        .groupBy(F.col("date").alias("booked_on"))
        .agg(F.count("*").alias("tickets"), _passenger_sketch())
    )
    window_end_dates = F.sequence(
        "booked_on", F.date_add("booked_on", ACTIVE_WINDOW_DAYS - 1)
    )
    return (
        daily.withColumn("date", F.explode(window_end_dates))
        .groupBy("date")
        .agg(
            F.sum("tickets").alias("tickets_30d"),
            _estimate_distinct_count().alias("passengers_30d"),
            F.max("booked_on").alias("latest"),
        )
        .filter(F.col("latest") == F.col("date"))
        .drop("latest")
    )


def _passenger_sketch() -> Column:
    return F.hll_sketch_agg("passenger_id", HLL_LG_CONFIG_K).alias("sketch")


def _estimate_distinct_count() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))
