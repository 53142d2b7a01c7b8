"""Merge a micro-batch into a table, rewriting only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.sources import ScratchTable, VersionedTable


def merge_into(
    table: VersionedTable,
    batch: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    notes: dict | None = None,
) -> None:
    """Overwrite each affected partition with `merge_fn` applied to its existing and incoming rows.

    The input to `merge_fn` has a `from_batch` column flagging the incoming rows. Its output must
    not include that column.
    """

    def merge_and_commit(df: DataFrame, affected_partitions: list) -> None:
        merged_df = merge_fn(df).hint("rebalance", table.partition_by)
        table.replace_partitions(merged_df, affected_partitions, notes)

    incoming_df = batch.withColumn("from_batch", F.lit(True))
    if not table.partitions():
        merge_and_commit(incoming_df, [])
        return
    # Materialize the batch: it is read twice, and recomputing it would rerun the stateful operator.
    with ScratchTable(incoming_df, "batch") as incoming_df:
        affected_partitions = [
            value
            for (value,) in incoming_df.select(table.partition_by).distinct().collect()
        ]
        existing_df = table.read(affected_partitions).select(
            *batch.columns, F.lit(False).alias("from_batch")
        )
        merge_and_commit(incoming_df.unionByName(existing_df), affected_partitions)


def upsert(
    table: VersionedTable,
    keys: Sequence[str],
    batch: DataFrame,
    notes: dict | None = None,
) -> None:
    """Upsert the batch into the table, using null-safe matching on `keys`."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*batch.columns), "from_batch").alias("row")
        return df.groupBy(*keys).agg(latest_row).select("row.*")

    merge_into(table, batch, get_latest_records, notes)
