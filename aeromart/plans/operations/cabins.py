"""Capacity, sales and boarding metrics per cabin, computed on deduplicated rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import percent, zero_if_null
from aeromart.operators.skew import salted_join
from aeromart.plans.dimensions import (
    FARES,
    fare_column_name,
    explode_cabins,
    with_airport_name,
    with_seat_counts,
)
from aeromart.plans.facts import (
    ROUTE_KEY,
    distinct_segments,
    flight_day,
    flights_with_check_in,
    is_cancelled,
    sales_per_flight,
    segments_with_no_show,
    with_sales,
)
from aeromart.sources import Source, materialize, open_tables


def cabin_load_per_airport_day(spark: SparkSession, source: Source) -> DataFrame:
    """Compute seat capacity and sales per day, departure airport and cabin.

    Unlike the mart's cabin occupancies, this includes flights without Economy seats or sales.
    """
    tables = open_tables(spark, source)
    flights = with_sales(tables.flights, distinct_segments(tables, "fare_conditions"))
    count_columns = [
        fare_column_name(fare, suffix) for fare in FARES for suffix in ("sold", "seats")
    ]
    return (
        with_airport_name(with_seat_counts(flights, tables), tables)
        .groupBy(flight_day(), "airport")
        .agg(*[zero_if_null(F.sum(name)).alias(name) for name in count_columns])
        .select("date", "airport", explode_cabins())
        .filter(F.col("sold") + F.col("seats") > 0)
        .withColumn("occupancy_percent", percent("sold", "seats"))
        .withColumnRenamed("sold", "passengers")
    )


def oversold_cabins(spark: SparkSession, source: Source) -> DataFrame:
    """Find cabins with more segments sold than seats, on non-cancelled flights with a seat map."""
    tables = open_tables(spark, source)
    sales = sales_per_flight(distinct_segments(tables, "fare_conditions"))
    flights = tables.flights.filter(~is_cancelled()).join(sales, "flight_id")
    return (
        with_seat_counts(flights, tables, "inner")
        .select("flight_id", explode_cabins())
        .withColumn("excess", F.col("sold") - F.col("seats"))
        .filter(F.col("excess") > 0)
    )


def no_shows_per_route(spark: SparkSession, source: Source) -> DataFrame:
    """Count ticketed passengers who did not board, per route and fare class."""
    tables = open_tables(spark, source)
    counts_by_flight = (
        segments_with_no_show(tables)
        .groupBy("flight_id", "fare_conditions")
        .agg(F.count("*").alias("ticketed"), F.count_if("no_show").alias("no_shows"))
    )
    return (
        counts_by_flight.join(flights_with_check_in(tables), "flight_id")
        .groupBy(*ROUTE_KEY, "fare_conditions")
        .agg(F.sum("ticketed").alias("ticketed"), F.sum("no_shows").alias("no_shows"))
        .withColumn("no_show_percent", percent("no_shows", "ticketed"))
    )


def seat_popularity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the occupancy rate and average check-in position per aircraft type and seat.

    Includes only arrived flights with recorded check-in. Seat assignments are deduplicated per
    flight, keeping the lowest boarding number. Seats chosen earliest are candidates for a surcharge.
    """
    tables = open_tables(spark, source)
    flights = flights_with_check_in(tables).select("flight_id", "aircraft_code")
    flights = materialize(flights, "checked-in-flights")
    flight_counts = flights.groupBy("aircraft_code").agg(F.count("*").alias("flights"))
    seat_assignments = tables.boarding_passes.groupBy("flight_id", "seat_no").agg(
        F.min("boarding_no").alias("boarding_no")
    )
    seat_stats = (
        salted_join(
            seat_assignments,
            flights,
            ["flight_id"],
            "inner",
            tables.boarding_passes,
            tables.flights,
        )
        .groupBy("aircraft_code", "seat_no")
        .agg(F.count("*").alias("taken"), F.avg("boarding_no").alias("avg_boarding_no"))
    )
    return (
        tables.seats.join(flight_counts, "aircraft_code", "left")
        .join(seat_stats, ["aircraft_code", "seat_no"], "left")
        .fillna({"flights": 0, "taken": 0})
        .withColumn("taken_percent", percent("taken", "flights"))
    )
