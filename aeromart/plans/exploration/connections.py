"""Delays and seat occupancy per connection (a directed city pair).

Flights with an unknown departure or arrival city are grouped under a null connection. The number
of connections is bounded by the number of listed city pairs, regardless of flight volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import all_present, quotient_to_hundredths, seconds_between
from aeromart.operators.ranking import rank_rows, top_n
from aeromart.operators.statistics import describe, summary_rows
from aeromart.plans.dimensions import with_connection, with_seat_counts
from aeromart.plans.exploration.charts import MAX_BARS
from aeromart.plans.facts import with_boarded
from aeromart.sources import Source, Tables, open_tables

_ROUTE_ENDPOINTS = ("departure", "arrival")


def delay_per_connection(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean departure and arrival delays of completed flights, in seconds and minutes.

    Both are rounded to two decimal places; minutes are derived from the rounded seconds.
    """
    tables = open_tables(spark, source)
    completed_flights = tables.flights.filter(
        all_present(
            *[
                f"{kind}_{end}"
                for kind in ("scheduled", "actual")
                for end in _ROUTE_ENDPOINTS
            ]
        )
    )
    totals = {
        end: F.sum(seconds_between(f"scheduled_{end}", f"actual_{end}"))
        for end in _ROUTE_ENDPOINTS
    }
    mean_delay_seconds = (
        with_connection(completed_flights, tables)
        .groupBy("connection")
        .agg(
            *[
                quotient_to_hundredths(totals[end], F.count("*")).alias(end)
                for end in _ROUTE_ENDPOINTS
            ]
        )
    )
    delays = {f"{end}_delay_seconds": F.col(end) for end in _ROUTE_ENDPOINTS}
    delays |= {
        f"{end}_delay_minutes": quotient_to_hundredths(end, 60)
        for end in _ROUTE_ENDPOINTS
    }
    return mean_delay_seconds.select(
        "connection",
        *[delay.cast("double").alias(name) for name, delay in delays.items()],
    )


def connection_delay_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Return summary statistics for the four delay measures, weighting connections equally."""
    delays = delay_per_connection(spark, source).drop("connection")
    summaries = [
        [F.lit(name).alias("measure"), *describe(name, quartiles=True)]
        for name in delays.columns
    ]
    return summary_rows(delays, summaries)


def top_connections_by_departure_delay(
    spark: SparkSession, source: Source, count: int = MAX_BARS
) -> DataFrame:
    """Return the connections with the highest mean departure delay."""
    return _most_delayed(
        delay_per_connection(spark, source), "departure_delay_minutes", count
    )


def top_connections_by_arrival_delay(
    spark: SparkSession, source: Source, count: int = MAX_BARS
) -> DataFrame:
    """Return the connections with the highest mean arrival delay."""
    return _most_delayed(
        delay_per_connection(spark, source), "arrival_delay_minutes", count
    )


def occupied_seats_per_connection(spark: SparkSession, source: Source) -> DataFrame:
    """Rank connections with at least one boarding pass by seat occupancy, highest first."""
    return rank_rows(
        _seat_occupancy(open_tables(spark, source)),
        "occupied_percentage",
        ["connection"],
    )


def top_connections_by_occupied_seats(
    spark: SparkSession, source: Source, count: int = MAX_BARS
) -> DataFrame:
    """Return the connections with the highest seat occupancy."""
    return top_n(
        _seat_occupancy(open_tables(spark, source)),
        count,
        "occupied_percentage",
        ["connection"],
    )


def _most_delayed(delays: DataFrame, measure: str, count: int) -> DataFrame:
    return top_n(delays.select("connection", measure), count, measure, ["connection"])


def _seat_occupancy(tables: Tables) -> DataFrame:
    """Compute boarding passes as a percentage of seats per connection.

    Flights without boarding passes still provide capacity, so they stay in the denominator.
    """
    flights = with_seat_counts(
        with_boarded(tables.flights, tables.boarding_passes), tables
    )
    occupancy = quotient_to_hundredths(F.col("boarded") * 100, F.col("seats")).cast(
        "double"
    )
    return (
        with_connection(flights, tables)
        .groupBy("connection")
        .agg(F.sum("boarded").alias("boarded"), F.sum("seats").alias("seats"))
        .dropna(subset="boarded")
        .select("connection", occupancy.alias("occupied_percentage"))
    )
