"""Approximate quantiles from mergeable summaries, computed in one pass without a full sort."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import all_present
from aeromart.plans.facts import ROUTE_KEY, arrival_delay
from aeromart.sources import Source, open_tables

# Each estimate is an observed value with a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000


def approx_delay_quantiles_per_route(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile arrival delay per route, in seconds."""
    flights = open_tables(spark, source).flights
    return (
        flights.filter(all_present("scheduled_arrival", "actual_arrival"))
        .select(*ROUTE_KEY, arrival_delay().alias("delay"))
        .groupBy(ROUTE_KEY)
        .agg(
            F.count("*").alias("flights"),
            *_approx_quantiles(
                "delay", p50_seconds=0.5, p90_seconds=0.9, p99_seconds=0.99
            ),
        )
    )


def approx_price_quartiles_per_fare(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate price quartiles and exact min and max per fare, including duplicates."""
    segments = open_tables(spark, source).ticket_flights
    return (
        segments.filter(F.isnotnull("amount"))
        .groupBy("fare_conditions")
        .agg(
            F.count("*").alias("segments"),
            F.min("amount").alias("min_amount"),
            *_approx_quantiles("amount", p25=0.25, p50=0.5, p75=0.75),
            F.max("amount").alias("max_amount"),
        )
    )


def _approx_quantiles(column: str, **probabilities: float) -> list[Column]:
    """Return one quantile column per probability, all computed from a single summary."""
    quantiles = F.percentile_approx(column, list(probabilities.values()), RANK_ACCURACY)
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
