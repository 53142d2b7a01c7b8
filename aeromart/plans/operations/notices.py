"""Metrics on advance notice of departure delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import minutes_between, percent
from aeromart.operators.latest import latest_per_key
from aeromart.plans.facts import UPDATE_SORT_KEY, is_late_departure
from aeromart.sources import Source, open_tables


def delay_notice_per_airport(spark: SparkSession, source: Source) -> DataFrame:
    """Return late departures, the share announced and the average notice per airport.

    A flight is included if its latest change feed record shows it departed over 15 minutes late.
    It counts as announced if its status first changed to Delayed before its scheduled departure.
    """
    updates = open_tables(spark, source).flight_updates
    is_delay_notice = (F.col("status") == "Delayed") & ~F.col("is_deleted")
    announced_at = F.min(F.when(is_delay_notice, F.col("changed_at"))).alias(
        "announced_at"
    )
    lead_minutes = minutes_between("announced_at", "scheduled_departure")
    notice_minutes = F.when(lead_minutes > 0, lead_minutes)
    return (
        latest_per_key(updates, "flight_id", UPDATE_SORT_KEY, announced_at)
        .filter(~F.col("is_deleted") & is_late_departure())
        .groupBy("departure_airport")
        .agg(
            F.count("*").alias("late_departures"),
            F.count(notice_minutes).alias("announced"),
            percent(F.count(notice_minutes), F.count("*")).alias("announced_percent"),
            F.avg(notice_minutes).alias("avg_notice_minutes"),
        )
    )
