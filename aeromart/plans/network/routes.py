"""Traffic metrics per route, keyed by departure and arrival airport code."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.functions import percent, zero_if_null
from aeromart.plans.dimensions import (
    ROUTE_COORDINATE_COLUMNS,
    with_distance,
    with_seat_counts,
)
from aeromart.plans.facts import (
    ROUTE_KEY,
    distinct_segments,
    is_cancelled,
    sales_per_flight,
    with_sales,
)
from aeromart.sources import Source, open_tables


def route_map_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Return coordinates, distance, seat-kilometres and passenger-kilometres per operated route."""
    tables = open_tables(spark, source)
    flights = with_sales(
        tables.flights.filter(~is_cancelled()), distinct_segments(tables)
    )
    routes = (
        with_seat_counts(flights, tables)
        .groupBy(ROUTE_KEY)
        .agg(
            F.count("*").alias("flights"),
            zero_if_null(F.sum("passengers")).alias("passengers"),
            zero_if_null(F.sum("seats")).alias("seats"),
        )
    )
    return with_distance(routes, tables).select(
        *ROUTE_KEY,
        *ROUTE_COORDINATE_COLUMNS,
        "distance_km",
        "flights",
        "passengers",
        "seats",
        (F.col("passengers") * F.col("distance_km")).alias("passenger_km"),
        (F.col("seats") * F.col("distance_km")).alias("seat_km"),
    )


def top_destinations_per_airport(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Return each airport's top `count` destinations by passengers, with their passenger share."""
    tables = open_tables(spark, source)
    airport_window = Window.partitionBy("departure_airport")
    rank = F.row_number().over(
        airport_window.orderBy(F.desc("passengers"), "arrival_airport")
    )
    return (
        tables.flights.join(sales_per_flight(distinct_segments(tables)), "flight_id")
        .groupBy(ROUTE_KEY)
        .agg(F.sum("passengers").alias("passengers"))
        .select(
            "departure_airport",
            rank.alias("place"),
            "arrival_airport",
            "passengers",
            percent("passengers", F.sum("passengers").over(airport_window)).alias(
                "share_percent"
            ),
        )
        .filter(F.col("place") <= count)
    )
