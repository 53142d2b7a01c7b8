"""Anomaly detection on daily airport measures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.functions import zero_if_null
from aeromart.plans.mart.combined import mart_rows
from aeromart.sources import Source, open_tables

# Minimum spread for each monitored measure, in that measure's unit. Without this floor, an airport
# that always has one flight would be flagged on a day it has two.
MIN_SPREAD = {
    "avg_delay_in_minutes": 5.0,
    "avg_occupancy_percent": 5.0,
    "num_of_flights": 1.0,
    "num_of_passengers": 10.0,
}

# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_SCALE_FACTOR = 1.4826


def unusual_airport_days(
    spark: SparkSession,
    source: Source,
    threshold: float = 3.5,
    min_history_days: int = 14,
) -> DataFrame:
    """Return the days in the mart on which a measure is an outlier for its airport.

    The output has one row per day, airport and measure, with the `value`, the airport's median
    (`typical`) and `spread`, the signed robust z-score (`score`), and `days_of_history`.
    """
    scores = score_airport_days(mart_rows(open_tables(spark, source)))
    return scores.filter(
        (F.col("days_of_history") >= min_history_days) & (F.abs("score") > threshold)
    )


def score_airport_days(mart: DataFrame) -> DataFrame:
    """Compute a robust z-score for each airport, day and monitored measure in the mart.

    The baseline is the airport's median and the spread is based on the median absolute deviation,
    so outliers distort neither. Each window partition holds one value per day.
    """
    history_window = Window.partitionBy("airport", "measure")
    min_spreads = F.create_map(
        *[F.lit(item) for pair in MIN_SPREAD.items() for item in pair]
    )
    deviation = F.col("value") - F.col("typical")
    scaled_mad = F.median(F.abs(deviation)).over(history_window) * _MAD_SCALE_FACTOR
    return (
        _fill_missing_days(mart)
        .unpivot(["date", "airport"], list(MIN_SPREAD), "measure", "value")
        .dropna()
        .withColumn("typical", F.median("value").over(history_window))
        .withColumn("spread", F.greatest(scaled_mad, min_spreads[F.col("measure")]))
        .withColumn("score", deviation / F.col("spread"))
        .withColumn("days_of_history", F.count("*").over(history_window))
    )


def _fill_missing_days(mart: DataFrame) -> DataFrame:
    """Fill date gaps between each airport's first and last day, setting missing counts to 0.

    The mart has no row for a day without flights, and a null count for a day without passengers.
    Missing delay and occupancy values stay null on those days.
    """
    next_date = F.lead("date").over(Window.partitionBy("airport").orderBy("date"))
    is_original_row = F.col("offset") == 0
    return (
        mart.dropna(subset=["date", "airport"])
        .withColumn("idle_after", zero_if_null(F.datediff(next_date, "date") - 1))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "idle_after")))
        .withColumn("date", F.date_add("date", "offset"))
        .withColumns(
            {name: F.when(is_original_row, F.col(name)) for name in MIN_SPREAD}
        )
        .fillna({"num_of_flights": 0, "num_of_passengers": 0})
    )
