"""Streaming jobs over the flight CDC feed, which has late, duplicate and out-of-order records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions import mean_of, month_start
from aeromart.operators.latest import latest_per_key
from aeromart.operators.pruning import prefilter_by_keys
from aeromart.plans.dimensions import with_airport_name
from aeromart.plans.facts import (
    UPDATE_SORT_KEY,
    departure_delay,
    flight_day,
    latest_updates,
)
from aeromart.sources import (
    ScratchTable,
    Source,
    Tables,
    Target,
    open_tables,
    open_target_folder,
)
from aeromart.sources.batch_log import (
    BATCH_COLUMN,
    LAST_BATCH,
    append_batch,
    create_log,
)
from aeromart.streaming.arrivals import deduplicate_stream
from aeromart.streaming.merging import merge_into
from aeromart.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream_to_table

_DEPARTURE_BOARD_COLUMNS = [
    "flight_no",
    "departure_airport",
    "status",
    "scheduled_departure",
    "actual_departure",
]


def stream_flight_board(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `flight_board`: the latest state and update count of each flight.

    Each micro-batch appends one row per changed flight, and a flight's rows are merged on read.
    Deleted flights remain in the table as tombstones (`is_deleted`) so that an older update cannot
    restore them. They are excluded from the result.
    """
    table = open_target_folder(spark, target).table(spark, "flight_board", BATCH_COLUMN)
    feed = trigger_config.read(open_tables(spark, source), "flight_updates")
    updates = deduplicate_stream(
        feed.select(
            "flight_id", *_DEPARTURE_BOARD_COLUMNS, *UPDATE_SORT_KEY, "is_deleted"
        )
    )
    updates = updates.withColumn("updates", F.lit(1).cast("long"))

    def get_latest_state(rows: DataFrame) -> DataFrame:
        board = latest_per_key(
            rows, "flight_id", UPDATE_SORT_KEY, F.sum("updates").alias("total")
        )
        return board.withColumn("updates", F.col("total")).select(updates.columns)

    def process_batch(batch_df: DataFrame, commit_metadata: dict) -> None:
        append_batch(
            table, get_latest_state(batch_df), commit_metadata, get_latest_state
        )

    create_log(table, updates)
    run_stream_to_table(table, updates, process_batch, trigger_config, large_state=True)
    board = get_latest_state(table.read()).filter(~F.col("is_deleted"))
    return board.select("flight_id", *_DEPARTURE_BOARD_COLUMNS, "changed_at", "updates")


def stream_corrected_departure_delay(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `live_departure_delays` as the feed corrects, moves and deletes flights.

    The table is initialized from `flights`. Each micro-batch retracts its flights' previous
    contributions and adds their current ones, using integer arithmetic so retractions are exact.
    `counted_departures` stores the contributions of the flights that the feed has changed.
    """
    tables = open_tables(spark, source)
    folder = open_target_folder(spark, target)
    daily_table = folder.table(spark, "live_departure_delays", "month")
    contribution_log = folder.table(spark, "counted_departures", BATCH_COLUMN)
    baseline_df = _delay_contributions(
        tables.flights.withColumn("is_deleted", F.lit(False)), tables, -1
    )
    if not daily_table.exists():
        daily_table.replace(_sum_deltas(_to_signed_deltas(baseline_df, 1)))
    create_log(contribution_log, baseline_df)

    def get_latest_contributions(contributions: DataFrame) -> DataFrame:
        return latest_per_key(contributions, "flight_id", ["as_of"])

    def compute_deltas(current_df: DataFrame) -> DataFrame:
        history_df = prefilter_by_keys(
            contribution_log.read().drop(BATCH_COLUMN).unionByName(baseline_df),
            current_df,
            "flight_id",
        )
        previous_df = get_latest_contributions(
            history_df.join(current_df, "flight_id", "left_semi")
        )
        return _to_signed_deltas(current_df, 1).union(
            _to_signed_deltas(previous_df, -1)
        )

    def process_batch(batch_df: DataFrame, commit_metadata: dict) -> None:
        with ScratchTable(
            _delay_contributions(batch_df, tables, commit_metadata[LAST_BATCH]),
            "counted",
        ) as current_df:
            # If the job stops between the two commits, the replayed batch only needs the second.
            if commit_metadata[LAST_BATCH] > daily_table.notes().get(LAST_BATCH, -1):
                merge_into(
                    daily_table,
                    compute_deltas(current_df),
                    _sum_deltas,
                    commit_metadata,
                )
            append_batch(
                contribution_log,
                current_df.hint("rebalance"),
                commit_metadata,
                get_latest_contributions,
            )

    changes = latest_updates(trigger_config.read(tables, "flight_updates"))
    run_stream_to_table(
        contribution_log, changes, process_batch, trigger_config, large_state=True
    )
    return daily_table.read().select(
        "date", "airport", "departed", "avg_delay_in_minutes"
    )


def _delay_contributions(
    flights: DataFrame, tables: Tables, batch_id: int
) -> DataFrame:
    """Return each flight's date, airport and delay, with a null delay for excluded flights."""
    return with_airport_name(flights, tables).select(
        "flight_id",
        flight_day(),
        "airport",
        F.when(~F.col("is_deleted"), departure_delay()).alias("delay"),
        F.lit(batch_id).alias("as_of"),
    )


def _to_signed_deltas(contributions: DataFrame, sign: int) -> DataFrame:
    return contributions.dropna(subset="delay").select(
        "date",
        "airport",
        month_start("date").alias("month"),
        F.lit(sign).alias("departed"),
        (F.col("delay") * sign).alias("delay_seconds"),
    )


def _sum_deltas(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("date", "airport", "month")
        .agg(
            F.sum("departed").alias("departed"),
            F.sum("delay_seconds").alias("delay_seconds"),
        )
        .filter(F.col("departed") > 0)
        .withColumn("avg_delay_in_minutes", mean_of("delay_seconds", "departed") / 60)
    )
