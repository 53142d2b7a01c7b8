"""Batch job that builds the daily airport mart from seven source tables."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.plans.mart.combined import mart_rows
from aeromart.sources import (
    CatalogTable,
    Source,
    Target,
    VersionedTable,
    open_tables,
    open_target,
)

MART_TABLE = "aggregates"
DATED_MART_TABLE = "aggregates_by_date"


def daily_airport_mart(
    spark: SparkSession, source: Source, target: Target = None, mode: str = "append"
) -> DataFrame:
    """Compute the whole mart, write it to the table `aggregates`, and return that table.

    A missing or mistyped input column fails the job before anything is written. Rows are appended
    unless `mode` is `errorifexists`; to reload dates without duplicating rows, use `backfill_mart`.
    """
    mart_df = mart_rows(open_tables(spark, source))
    store = open_target(spark, target)
    store.write(mart_df, MART_TABLE, mode)
    return store.read_as(spark, MART_TABLE, mart_df.schema)


def open_dated_mart(
    spark: SparkSession, target: Target
) -> VersionedTable | CatalogTable:
    """Open the date-partitioned mart that backfills and refreshes update incrementally."""
    return open_target(spark, target).table(
        spark, DATED_MART_TABLE, partition_by="date"
    )


def repartition_by_date(df: DataFrame) -> DataFrame:
    """Repartition by date for writing. A date has at most one row per airport, so cannot skew."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "date")
