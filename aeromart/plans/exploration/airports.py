"""Airport locations and traffic volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import english, latitude, longitude
from aeromart.operators.ranking import top_n
from aeromart.plans.dimensions import with_airport_name, with_location
from aeromart.plans.exploration.charts import (
    MAX_BARS,
    FLIGHTS_PER_MARKER_UNIT,
    PASSENGERS_PER_MARKER_UNIT,
)
from aeromart.plans.facts import with_boarded
from aeromart.plans.mart.measures import num_of_flights
from aeromart.sources import Source, open_tables


def airport_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return every airport with its English name and city and numeric `long` and `lat`."""
    return open_tables(spark, source).airports_data.withColumns(
        {
            "airport_name": english("airport_name"),
            "city": english("city"),
            "long": longitude("coordinates"),
            "lat": latitude("coordinates"),
        }
    )


def top_airports_by_departures(
    spark: SparkSession, source: Source, count: int = MAX_BARS
) -> DataFrame:
    """Return the top airports by departures of any status; unknown airports form one group."""
    tables = open_tables(spark, source)
    totals = (
        with_airport_name(tables.flights, tables)
        .groupBy("airport")
        .agg(num_of_flights())
    )
    return top_n(totals, count, "num_of_flights", ["airport"])


def top_airports_by_boarded_passengers(
    spark: SparkSession, source: Source, count: int = MAX_BARS
) -> DataFrame:
    """Return the top airports by boarding passes issued, excluding airports with none."""
    tables = open_tables(spark, source)
    boarded = with_boarded(tables.flights, tables.boarding_passes).dropna(
        subset="boarded"
    )
    totals = (
        with_airport_name(boarded, tables)
        .groupBy("airport")
        .agg(F.sum("boarded").alias("boarded_passengers"))
    )
    return top_n(totals, count, "boarded_passengers", ["airport"])


def boarded_passengers_per_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return the boarding pass count and map marker size per departure location."""
    tables = open_tables(spark, source)
    return (
        with_location(with_boarded(tables.flights, tables.boarding_passes), tables)
        .groupBy("long", "lat")
        .agg(F.sum("boarded").alias("boarded_passengers"))
        .withColumn(
            "marker_size", F.col("boarded_passengers") / PASSENGERS_PER_MARKER_UNIT
        )
    )


def flights_per_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return the flight count and map marker size per departure location."""
    tables = open_tables(spark, source)
    return (
        with_location(tables.flights, tables)
        .groupBy("long", "lat")
        .agg(num_of_flights())
        .withColumn("marker_size", F.col("num_of_flights") / FLIGHTS_PER_MARKER_UNIT)
    )
