"""Preview of how a refresh would change previously published mart values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.plans.facts import apply_updates, latest_updates
from aeromart.plans.mart.combined import MART_INPUTS, mart_versions
from aeromart.sources import Source, open_tables

_MART_KEY = ["date", "airport"]


def mart_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Return the `reported` and `restated` values of mart measures changed by `flight_updates`.

    Returns one row per date, airport and `measure`. Added values have a null `reported` and removed
    values a null `restated`. Nothing is written, so this can be used as a dry run before a refresh.
    """
    tables = open_tables(spark, source).check(MART_INPUTS)
    updated_flights = apply_updates(
        tables.flights, latest_updates(tables.flight_updates)
    )
    versioned_flights = tables.flights.withColumn(
        "version", F.lit("reported")
    ).unionByName(
        updated_flights.drop("update_id").withColumn("version", F.lit("restated"))
    )
    pivot_columns = [
        F.max(F.when(F.col("version") == version, F.col("figure"))).alias(version)
        for version in ("reported", "restated")
    ]
    return (
        mart_versions(tables, versioned_flights)
        .unpivot(["version", *_MART_KEY], None, "measure", "figure")
        .groupBy(*_MART_KEY, "measure")
        .agg(*pivot_columns)
        .filter(~F.col("reported").eqNullSafe(F.col("restated")))
    )
