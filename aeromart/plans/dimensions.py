"""Lookups against the airport, aircraft and seat dimension tables.

These tables do not grow with traffic. Their JSON and coordinates are parsed once per lookup row,
and a lookup is broadcast if its table's measured size is small enough.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions import english, great_circle_km, latitude, longitude, named
from aeromart.operators.sizes import broadcast_lookup_if_small
from aeromart.sources import Tables

# Cabin classes, as they appear in `fare_conditions`.
FARES = ("Economy", "Business", "Comfort")

ROUTE_COORDINATE_COLUMNS = [
    "departure_long",
    "departure_lat",
    "arrival_long",
    "arrival_lat",
]


def airport_names(tables: Tables) -> DataFrame:
    """Return each listed airport's code as `departure_airport` and English name as `airport`."""
    return tables.airports_data.select(
        F.col("airport_code").alias("departure_airport"),
        english("airport_name").alias("airport"),
    )


def with_airport(
    df: DataFrame,
    tables: Tables,
    code_column: str,
    how: str = "left",
    **attributes: Column,
) -> DataFrame:
    """Add `attributes` computed from `airports_data`, joining on `code_column`."""
    lookup = tables.airports_data.select(
        F.col("airport_code").alias(code_column), *named(attributes)
    )
    return df.join(
        broadcast_lookup_if_small(lookup, tables.airports_data), code_column, how
    )


def with_airport_name(
    df: DataFrame,
    tables: Tables,
    code_column: str = "departure_airport",
    how: str = "left",
) -> DataFrame:
    """Add the English name as `airport`. Reports group by it, merging airports that share a name."""
    return with_airport(df, tables, code_column, how, airport=english("airport_name"))


def with_location(
    df: DataFrame,
    tables: Tables,
    code_column: str = "departure_airport",
    prefix: str = "",
) -> DataFrame:
    """Add the airport's `long` and `lat` columns, with an optional name prefix."""
    coordinates = {
        f"{prefix}long": longitude("coordinates"),
        f"{prefix}lat": latitude("coordinates"),
    }
    return with_airport(df, tables, code_column, **coordinates)


def with_distance(df: DataFrame, tables: Tables) -> DataFrame:
    """Add `ROUTE_COORDINATE_COLUMNS` and the great-circle `distance_km` between the airports."""
    df = with_location(df, tables, "departure_airport", "departure_")
    df = with_location(df, tables, "arrival_airport", "arrival_")
    return df.withColumn("distance_km", great_circle_km(*ROUTE_COORDINATE_COLUMNS))


def with_cities(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the English `departure_city` and `arrival_city`."""
    df = with_airport(df, tables, "departure_airport", departure_city=english("city"))
    return with_airport(df, tables, "arrival_airport", arrival_city=english("city"))


def with_connection(df: DataFrame, tables: Tables) -> DataFrame:
    """Add `connection`, the hyphen-separated city pair; null if either city is unknown."""
    connection = F.concat("departure_city", F.lit("-"), "arrival_city")
    return with_cities(df, tables).withColumn("connection", connection)


def aircraft_types(tables: Tables) -> DataFrame:
    """Return every listed aircraft type with its English `model`."""
    return tables.aircrafts_data.withColumn("model", english("model"))


def with_model(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the English `model` of each row's `aircraft_code`."""
    models = aircraft_types(tables).select("aircraft_code", "model")
    return df.join(
        broadcast_lookup_if_small(models, tables.aircrafts_data),
        "aircraft_code",
        "left",
    )


def with_seat_counts(df: DataFrame, tables: Tables, how: str = "left") -> DataFrame:
    """Add total `seats` and per-cabin counts such as `economy_seats`; null without a seat map."""
    seat_counts = tables.seats.groupBy("aircraft_code").agg(
        F.count("*").alias("seats"), *count_per_fare("seats")
    )
    return df.join(
        broadcast_lookup_if_small(seat_counts, tables.seats), "aircraft_code", how
    )


def with_listed_seat_counts(df: DataFrame, tables: Tables) -> DataFrame:
    """Apply `with_seat_counts` and add `listed_seats`, null for types not in `aircrafts_data`."""
    listed = tables.aircrafts_data.select(
        "aircraft_code", F.lit(True).alias("is_listed")
    )
    return (
        with_seat_counts(df, tables)
        .join(
            broadcast_lookup_if_small(listed, tables.aircrafts_data),
            "aircraft_code",
            "left",
        )
        .withColumn("listed_seats", F.when(F.col("is_listed"), F.col("seats")))
    )


def fare_column_name(fare: str, suffix: str) -> str:
    """Return the column name for a per-cabin count, such as `economy_seats` or `business_sold`."""
    return f"{fare.lower()}_{suffix}"


def count_per_fare(suffix: str) -> list[Column]:
    """Return aggregate expressions that count the rows of each cabin in one pass."""
    return [
        F.count_if(F.col("fare_conditions") == fare).alias(
            fare_column_name(fare, suffix)
        )
        for fare in FARES
    ]


def explode_cabins() -> Column:
    """Unpivot the per-cabin count columns into rows of `fare_conditions`, `sold` and `seats`."""
    cabins = [
        F.struct(
            F.lit(fare).alias("fare_conditions"),
            F.col(fare_column_name(fare, "sold")).alias("sold"),
            F.col(fare_column_name(fare, "seats")).alias("seats"),
        )
        for fare in FARES
    ]
    return F.inline(F.array(*cabins))
