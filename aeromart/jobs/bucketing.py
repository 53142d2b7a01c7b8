"""A bucketed copy of the booking database that avoids shuffles in downstream queries."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aeromart.jobs.warehouse import require_same_count
from aeromart.operators.sizes import shuffle_partitions
from aeromart.operators.skew import is_skewed
from aeromart.session import run_concurrently
from aeromart.sources import CatalogStore, Source, open_tables
from aeromart.sources.schemas import DATABASE_TABLES

# The most common shuffle key of each fact table.
BUCKET_KEYS = {
    "boarding_passes": "ticket_no",
    "bookings": "book_ref",
    "flights": "flight_id",
    "ticket_flights": "ticket_no",
    "tickets": "book_ref",
}


def bucketed_warehouse_load(
    spark: SparkSession, source: Source, target: CatalogStore
) -> DataFrame:
    """Copy the eight tables into an empty catalog database, bucketed to avoid later shuffles.

    Queries on that database can deduplicate segments and join them to tickets without shuffling
    the segments. There is one bucket per shuffle partition, so run those queries with the same
    partition count. One task reads a whole bucket, so a table with a skewed key is not bucketed.
    Returns each `table_name` and its `bucketed_by` column.
    """
    if not isinstance(target, CatalogStore):
        raise TypeError(
            "only a catalog remembers buckets, so the target must be in one"
        )
    tables = open_tables(spark, source).check(DATABASE_TABLES)

    def copy_table(name: str) -> str | None:
        bucket_key = BUCKET_KEYS.get(name)
        if bucket_key and is_skewed(tables[name], [bucket_key]):
            bucket_key = None
        if bucket_key:
            target.create_bucketed(
                tables[name], name, bucket_key, shuffle_partitions(spark)
            )
        else:
            target.write(tables[name], name, "errorifexists")
        require_same_count(name, tables[name], target.read(spark, name))
        return bucket_key

    bucket_keys = pa.array(
        run_concurrently(spark, copy_table, DATABASE_TABLES), pa.string()
    )
    return spark.createDataFrame(
        pa.table({"table_name": DATABASE_TABLES, "bucketed_by": bucket_keys})
    )
