"""Streaming join of boarding passes to sold segments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aeromart.plans.facts import SEGMENT_SORT_KEY
from aeromart.sources import Source, Target, open_tables, open_target_folder
from aeromart.sources.batch_log import BATCH_COLUMN, append_batch, create_log
from aeromart.streaming.arrivals import join_streams_deduplicated
from aeromart.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream_to_table


def stream_boarded_segments(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append segments that have a boarding pass (flown revenue) to `boarded_segments`.

    Each match is written once, regardless of arrival order or the delay between the two sides.
    """
    tables = open_tables(spark, source)
    table = open_target_folder(spark, target).table(
        spark, "boarded_segments", BATCH_COLUMN
    )
    segments_df = trigger.read(tables, "ticket_flights")
    passes_df = trigger.read(tables, "boarding_passes")
    boarded_df = join_streams_deduplicated(segments_df, passes_df, SEGMENT_SORT_KEY)
    create_log(table, boarded_df)
    run_stream_to_table(
        table, boarded_df, partial(append_batch, table), trigger, large_state=True
    )
    return table.read().drop(BATCH_COLUMN)
