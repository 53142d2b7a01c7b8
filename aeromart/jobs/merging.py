"""Helpers for merging incremental changes into large tables and tracking applied updates."""

from pyspark.sql import DataFrame

from aeromart.functions import month_start
from aeromart.operators.pruning import prefilter_by_keys
from aeromart.plans.facts import latest_updates
from aeromart.sources import ScratchTable, VersionedTable
from aeromart.sources.batch_log import (
    BATCH_COLUMN,
    LAST_BATCH,
    append_batch,
    create_log,
)

MONTH = "month"

# Table metadata key for the last update log batch applied to the table.
APPLIED_BATCH_KEY = "applied_batch"
NO_BATCH = -1


def merge_by_month(
    table: VersionedTable,
    initial_df: DataFrame,
    changed_keys_df: DataFrame,
    upserts_df: DataFrame,
    timestamp_col: str,
    metadata: dict | None = None,
) -> None:
    """Delete rows matching the materialized `changed_keys_df` from `table`; insert `upserts_df`.

    The table is initialized from `initial_df` and partitioned by the month of `timestamp_col`. Only
    affected partitions are rewritten, in one commit. Without changes, nothing is rewritten.
    """
    [merge_key] = changed_keys_df.columns
    initial_df, upserts_df = (
        df.withColumn(MONTH, month_start(timestamp_col))
        for df in (initial_df, upserts_df)
    )

    def apply_changes(existing_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(changed_keys_df, merge_key, "left_anti")
        return unchanged_df.unionByName(upserts_df).hint("rebalance", MONTH)

    if not table.exists():
        table.replace(apply_changes(initial_df), metadata)
    elif not changed_keys_df.isEmpty():
        stale_df = prefilter_by_keys(table.read(), changed_keys_df, merge_key).join(
            changed_keys_df, merge_key, "left_semi"
        )
        affected_months_df = (
            stale_df.select(MONTH).union(upserts_df.select(MONTH)).distinct()
        )
        months = [month for (month,) in affected_months_df.collect()]
        table.replace_partitions(apply_changes(table.read(months)), months, metadata)


def append_latest_updates(update_log: VersionedTable, feed_df: DataFrame) -> int:
    """Append each flight's latest update if newer than those logged; return the last batch id.

    This stops a late-arriving update from overwriting a newer one or restoring a deleted flight.
    """
    create_log(update_log, latest_updates(feed_df))
    logged_df = update_log.read().drop(BATCH_COLUMN)
    last_batch_id = update_log.notes().get(LAST_BATCH, NO_BATCH)
    latest_df = latest_updates(feed_df.unionByName(logged_df))
    new_updates_df = latest_df.join(
        logged_df, ["flight_id", "update_id"], "left_anti"
    ).select(logged_df.columns)
    with ScratchTable(new_updates_df, "new-updates") as new_updates_df:
        if new_updates_df.isEmpty():
            return last_batch_id
        append_batch(update_log, new_updates_df, {LAST_BATCH: last_batch_id + 1})
    return last_batch_id + 1
