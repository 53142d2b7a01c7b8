"""Six measures aggregated by day and departure airport.

`date` is a UTC date and `airport` is the English airport name; either is null if unknown. Flights
of all statuses are included, and segments are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import all_present, named
from aeromart.plans.dimensions import (
    airport_names,
    with_airport_name,
    with_listed_seat_counts,
    with_seat_counts,
)
from aeromart.plans.facts import flight_day, with_sales
from aeromart.plans.mart import measures
from aeromart.sources import Source, open_tables


def flights_per_airport_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count scheduled departures per airport and day."""
    tables = open_tables(spark, source)
    flights = with_airport_name(tables.flights, tables)
    return flights.groupBy(flight_day(), "airport").agg(measures.num_of_flights())


def bookings_per_airport_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count segments booked per day for each departure airport in the airport dimension.

    `date` is the booking date, not the flight date. An airport with no sales still gets a row,
    with a null date and a count of 1.
    """
    tables = open_tables(spark, source)
    counts_by_code = (
        measures.booked_segments(tables)
        .groupBy("date", "departure_airport")
        .agg(F.sum("copies").alias("segments"))
    )
    return (
        airport_names(tables)
        .join(counts_by_code, "departure_airport", "left")
        .groupBy("date", "airport")
        .agg(F.sum(F.coalesce("segments", F.lit(1))).alias("num_of_bookings"))
    )


def departure_delay_per_airport_day(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean delay in minutes of departed flights; early departures count as negative."""
    tables = open_tables(spark, source)
    departed_flights = tables.flights.filter(
        all_present("scheduled_departure", "actual_departure")
    )
    return (
        with_airport_name(departed_flights, tables)
        .groupBy(flight_day(), "airport")
        .agg(measures.avg_delay_in_minutes())
    )


def occupancy_per_airport_day(spark: SparkSession, source: Source) -> DataFrame:
    """Compute segments sold as a percentage of seat capacity; oversold days exceed 100."""
    tables = open_tables(spark, source)
    flights = with_listed_seat_counts(
        with_sales(tables.flights, tables.ticket_flights), tables
    )
    return (
        with_airport_name(flights, tables)
        .groupBy(flight_day(), "airport")
        .agg(measures.avg_occupancy_percent())
    )


def fare_occupancy_per_airport_day(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the percentage of Economy, Business and Comfort seats sold per airport and day.

    See `measures.cabin_totals` for which flights qualify. Only airports in the airport dimension
    are included; those without qualifying flights get a row with a null date.
    """
    tables = open_tables(spark, source)
    agg_exprs = measures.cabin_totals()
    totals_by_code = (
        with_seat_counts(with_sales(tables.flights, tables.ticket_flights), tables)
        .filter(F.col("economy_seats") > 0)
        .groupBy(flight_day(), "departure_airport")
        .agg(*named(agg_exprs))
    )
    return (
        airport_names(tables)
        .join(totals_by_code, "departure_airport", "left")
        .groupBy("date", "airport")
        .agg(*[F.sum(name).alias(name) for name in agg_exprs])
        .select("date", "airport", *named(measures.cabin_occupancies()))
    )


def passengers_per_airport_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count ticketed passengers, including no-shows; null if there are none."""
    tables = open_tables(spark, source)
    flights = with_airport_name(
        with_sales(tables.flights, tables.ticket_flights), tables
    )
    return flights.groupBy(flight_day(), "airport").agg(measures.num_of_passengers())
