"""Seat capacity, range and usage per aircraft type. Types sharing a model name are not merged."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.operators.ranking import rank_rows
from aeromart.plans.dimensions import aircraft_types, with_model, with_seat_counts
from aeromart.plans.mart.measures import num_of_flights
from aeromart.sources import Source, open_tables

_TIE_BREAKERS = ["model", "aircraft_code"]


def seats_per_model(spark: SparkSession, source: Source) -> DataFrame:
    """Rank listed aircraft types by seat count (null without a seat map), highest first."""
    tables = open_tables(spark, source)
    return (
        rank_rows(
            with_seat_counts(aircraft_types(tables), tables), "seats", _TIE_BREAKERS
        )
        .withColumnRenamed("seats", "seats_available")
        .select("place", "model", "range_km", "seats_available")
    )


def range_per_model(spark: SparkSession, source: Source) -> DataFrame:
    """Rank listed aircraft types by range, longest first."""
    aircraft = aircraft_types(open_tables(spark, source))
    return rank_rows(aircraft, "range_km", _TIE_BREAKERS).select(
        "place", "model", "range_km"
    )


def flights_per_aircraft_code(spark: SparkSession, source: Source) -> DataFrame:
    """Count flights per aircraft code, including codes missing from `aircrafts_data`."""
    return (
        open_tables(spark, source)
        .flights.groupBy("aircraft_code")
        .agg(num_of_flights())
    )


def flights_per_model(spark: SparkSession, source: Source) -> DataFrame:
    """Rank aircraft types in use by flight count, highest first; unlisted types have a null model."""
    tables = open_tables(spark, source)
    counts = with_model(flights_per_aircraft_code(spark, tables), tables)
    return rank_rows(counts, "num_of_flights", _TIE_BREAKERS).select(
        "place", "model", "num_of_flights"
    )
