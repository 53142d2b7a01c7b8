"""Dashboard tables that complement the daily mart: monthly rollups and flight-level facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import mean_of, money, month_start, named, percent, zero_if_null
from aeromart.plans.dimensions import (
    with_airport_name,
    with_cities,
    with_listed_seat_counts,
    with_model,
    with_seat_counts,
)
from aeromart.plans.facts import (
    arrival_delay,
    departure_delay,
    distinct_passes,
    distinct_segments,
    flight_day,
    has_scheduled_departure,
    with_boarded,
    with_sales,
)
from aeromart.sources import Source, Target, open_tables, open_target


def airport_month_rollup(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write and return `airport_months`: metrics per airport and month, with all subtotals.

    `level` is `airport_month`, `airport`, `month` or `total`. Additive measures are rolled up
    before dividing, so every level averages over flights rather than averaging averages.
    """
    tables = open_tables(spark, source)
    measures = {
        "flights": F.count("*"),
        "passengers": F.sum("passengers"),
        "seats": F.sum("listed_seats"),
        "departed": F.count("actual_departure"),
        "delay": F.sum(departure_delay()),
    }
    is_all_airports = F.isnull("airport")
    is_all_months = F.isnull("month")
    level = (
        F.when(is_all_airports & is_all_months, "total")
        .when(is_all_airports, "month")
        .when(is_all_months, "airport")
        .otherwise("airport_month")
    )
    flights_df = with_sales(
        tables.flights.filter(has_scheduled_departure()), tables.ticket_flights
    )
    rollup_df = (
        with_airport_name(with_listed_seat_counts(flights_df, tables), tables)
        .dropna(subset="airport")
        .groupBy("airport", month_start("scheduled_departure").alias("month"))
        .agg(*named(measures))
        .cube("airport", "month")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            level.alias("level"),
            "airport",
            "month",
            F.col("flights").alias("num_of_flights"),
            zero_if_null("passengers").alias("num_of_passengers"),
            (mean_of("delay", "departed") / 60).alias("avg_delay_in_minutes"),
            percent("passengers", "seats").alias("avg_occupancy_percent"),
        )
    )
    return open_target(spark, target).replace(rollup_df, "airport_months")


def flight_facts(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write and return `flight_facts`: each flight's cities, model, load, revenue and delays."""
    tables = open_tables(spark, source)
    flights_df = with_sales(tables.flights, distinct_segments(tables, "amount"))
    flights_df = with_boarded(flights_df, distinct_passes(tables))
    facts_df = with_cities(
        with_model(with_seat_counts(flights_df, tables), tables), tables
    ).select(
        "flight_id",
        flight_day(),
        "departure_city",
        "arrival_city",
        "model",
        *[
            zero_if_null(name).alias(name)
            for name in ("seats", "passengers", "boarded")
        ],
        money("revenue").alias("revenue"),
        departure_delay().alias("departure_delay_seconds"),
        arrival_delay().alias("arrival_delay_seconds"),
    )
    return open_target(spark, target).replace(facts_df, "flight_facts")
