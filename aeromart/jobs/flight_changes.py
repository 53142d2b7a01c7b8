"""Batch jobs over the flight change feed, which has late, duplicate and out-of-order records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.jobs.merging import (
    APPLIED_BATCH_KEY,
    MONTH,
    NO_BATCH,
    append_latest_updates,
    merge_by_month,
)
from aeromart.operators.sequences import Sequences, lead_scan, lag_scan, running_total
from aeromart.plans.facts import UPDATE_SORT_KEY, upserted_flights, latest_updates
from aeromart.sources import (
    ScratchTable,
    Source,
    Target,
    open_tables,
    open_target,
    open_target_folder,
)
from aeromart.sources.batch_log import BATCH_COLUMN

MERGED_FLIGHTS = "merged_flights"


def flights_upsert(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Apply the change feed to `merged_flights`, which is initialized from the source flights.

    Each flight's latest change inserts, updates or deletes it. These changes are logged in
    `applied_flight_updates`, so only month partitions with new changes are rewritten, and a feed
    with no new changes writes nothing. Readers see the previous version until the job commits.
    """
    tables = open_tables(spark, source).check(["flights", "flight_updates"])
    store = open_target_folder(spark, target)
    flights_table = store.table(spark, MERGED_FLIGHTS, MONTH)
    update_log = store.table(spark, "applied_flight_updates", BATCH_COLUMN)
    metadata = {
        APPLIED_BATCH_KEY: append_latest_updates(update_log, tables.flight_updates)
    }
    pending_df = update_log.read().filter(
        F.col(BATCH_COLUMN) > flights_table.notes().get(APPLIED_BATCH_KEY, NO_BATCH)
    )
    initial_df = tables.flights.withColumn("update_id", F.lit(None).cast("long"))
    with ScratchTable(latest_updates(pending_df), "pending-updates") as latest_df:
        changed_keys_df = latest_df.select("flight_id")
        upserts_df = upserted_flights(latest_df)
        merge_by_month(
            flights_table,
            initial_df,
            changed_keys_df,
            upserts_df,
            "scheduled_departure",
            metadata,
        )
    return flights_table.read().drop(MONTH)


def flight_status_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write and return `flight_status_history`: an SCD Type 2 history of each flight's state.

    The state is the flight status, or `Deleted`. Each period runs from `valid_from` (inclusive) to
    `valid_to` (exclusive), which is null for the current period.
    """
    feed_df = open_tables(spark, source).flight_updates
    state = (
        F.when(F.col("is_deleted"), "Deleted").otherwise(F.col("status")).alias("state")
    )
    updates_df = feed_df.select("flight_id", *UPDATE_SORT_KEY, state)
    new_period_flag = F.when(F.col("before.state") == F.col("state"), 0).otherwise(1)
    period_end = F.when(
        F.col("after.state") != F.col("state"), F.col("after.changed_at")
    )
    periods_df = (
        Sequences.of(updates_df, ["flight_id"], UPDATE_SORT_KEY, drop_copies=True)
        .scan(before=lag_scan("state"), after=lead_scan("state", "changed_at"))
        .scan(period_no=running_total(new_period_flag))
        .summarize(
            ["period_no", "state"],
            F.min("changed_at").alias("valid_from"),
            F.max(period_end).alias("valid_to"),
            F.count("*").alias("updates"),
        )
        .withColumn("period_no", F.col("period_no").cast("int"))
    )
    return open_target(spark, target).replace(periods_df, "flight_status_history")
