"""Validation and deduplication jobs that write drop-in replacements for source tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.plans.facts import STATUSES, has_arrived
from aeromart.sources import Source, Target, open_tables, open_target

CLEAN_FLIGHTS = "clean_flights"


def flight_rules() -> dict[str, Column]:
    """Return each rule's violation condition. Comparing a null timestamp is not a violation."""
    is_missing_actual_time = F.isnull("actual_departure") | F.isnull("actual_arrival")
    return {
        "missing_schedule": F.isnull("scheduled_departure")
        | F.isnull("scheduled_arrival"),
        "schedule_order": F.col("scheduled_arrival") <= F.col("scheduled_departure"),
        "actual_order": F.col("actual_arrival") <= F.col("actual_departure"),
        "missing_actual": has_arrived() & is_missing_actual_time,
        "same_airport": F.col("departure_airport") == F.col("arrival_airport"),
        "unknown_status": ~F.col("status").isin(*STATUSES),
    }


def flight_validation(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Split flights into `clean_flights` and `quarantined_flights`; return the rule violations."""
    store = open_target(spark, target)
    violations = [
        F.when(is_violated, rule) for rule, is_violated in flight_rules().items()
    ]
    is_valid = F.coalesce(*violations).isNull()
    flights_df = open_tables(spark, source).flights
    store.replace(flights_df.filter(is_valid), CLEAN_FLIGHTS)
    invalid_df = flights_df.filter(~is_valid).withColumn(
        "broken_rules", F.array_compact(F.array(*violations))
    )
    quarantined_df = store.replace(invalid_df, "quarantined_flights")
    return quarantined_df.select("flight_id", F.explode("broken_rules").alias("rule"))


def ticket_flights_without_repeats(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store and return `distinct_ticket_flights`: each segment once, and its number of `copies`."""
    segments_df = open_tables(spark, source).ticket_flights
    deduplicated_df = segments_df.groupBy(segments_df.columns).agg(
        F.count("*").alias("copies")
    )
    return open_target(spark, target).replace(
        deduplicated_df, "distinct_ticket_flights"
    )
