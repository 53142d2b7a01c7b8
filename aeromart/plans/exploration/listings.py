"""Daily airport listings, with dates formatted as strings for display.

These resemble the mart's aggregates but differ in which rows they include. Dates are formatted
only after aggregation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import day_text, percent, two_decimals_text
from aeromart.plans.dimensions import (
    airport_names,
    with_airport_name,
    with_listed_seat_counts,
)
from aeromart.plans.facts import booking_entries, flight_day, with_sales
from aeromart.plans.mart.measures import num_of_flights, num_of_passengers
from aeromart.sources import Source, open_tables


def passengers_per_listed_airport_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily ticketed passengers per listed airport; those without flights get a null date."""
    tables = open_tables(spark, source)
    totals_by_code = (
        with_sales(tables.flights, tables.ticket_flights)
        .groupBy(flight_day(), "departure_airport")
        .agg(F.sum("passengers").alias("passengers"))
    )
    return _format_for_display(
        airport_names(tables)
        .join(totals_by_code, "departure_airport", "left")
        .groupBy("date", "airport")
        .agg(num_of_passengers())
    )


def all_bookings_per_airport_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count booked segments per day and departure airport, including every booking.

    A booking without tickets, a ticket without segments and a segment without a known airport
    each count once under a null airport.
    """
    tables = open_tables(spark, source)
    entries = booking_entries(
        tables.flights.select("flight_id", "departure_airport"), tables
    )
    totals_by_code = entries.groupBy("date", "departure_airport").agg(
        F.sum("entries").alias("entries")
    )
    return _format_for_display(
        with_airport_name(totals_by_code, tables)
        .groupBy("date", "airport")
        .agg(F.sum("entries").alias("num_of_bookings"))
    )


def arrivals_per_airport_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count scheduled arrivals per day and airport; `arrival_airport` is the English name."""
    tables = open_tables(spark, source)
    return _format_for_display(
        with_airport_name(tables.flights, tables, "arrival_airport")
        .groupBy(F.to_date("scheduled_arrival").alias("date"), "airport")
        .agg(num_of_flights())
        .withColumnRenamed("airport", "arrival_airport")
    )


def mean_flight_occupancy_per_airport_day(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return mean flight occupancy per day and airport, as a number and a formatted string.

    Unlike in the mart, flights are weighted equally. Flights without passengers or without a seat
    count for a listed aircraft type are excluded from the mean.
    """
    tables = open_tables(spark, source)
    flights = with_listed_seat_counts(
        with_sales(tables.flights, tables.ticket_flights), tables
    )
    return _format_for_display(
        with_airport_name(flights, tables)
        .groupBy(flight_day(), "airport")
        .agg(
            F.avg(percent("passengers", "listed_seats")).alias("avg_occupancy_percent")
        )
        .withColumn("avg_occupancy_text", two_decimals_text("avg_occupancy_percent"))
    )


def _format_for_display(df: DataFrame) -> DataFrame:
    return df.withColumn("date", day_text("date"))
