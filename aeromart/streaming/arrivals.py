"""Stream deduplication with no limit on how late a duplicate can arrive.

`dropDuplicates` and stream-stream joins shuffle every row, so a heavily duplicated row would skew
a single task. These aggregations combine duplicates before the shuffle and keep one small state
entry per key. They require update output mode, which emits the keys updated by each micro-batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives."""
    return (
        stream_df.withColumn("seen", _batch_time())
        .groupBy(stream_df.columns)
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def join_streams_deduplicated(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join two streams, emitting each key once, in the micro-batch where it first matches.

    Within each stream, rows with the same `join_keys` must be exact duplicates.
    """
    seen_columns = ("left_seen", "right_seen")
    union_df = left_df.withColumn(seen_columns[0], _batch_time()).unionByName(
        right_df.withColumn(seen_columns[1], _batch_time()), allowMissingColumns=True
    )
    state_df = union_df.groupBy(*join_keys).agg(
        *[
            F.max(name).alias(name)
            for name in union_df.columns
            if name not in join_keys
        ],
        *[F.min(name).alias(f"{name}_first") for name in seen_columns],
    )
    left_is_new, right_is_new = (
        (F.col(name) == _batch_time()) & (F.col(name) == F.col(f"{name}_first"))
        for name in seen_columns
    )
    matched_df = state_df.dropna(subset=seen_columns).filter(left_is_new | right_is_new)
    return matched_df.select(union_df.columns).drop(*seen_columns)


def _batch_time() -> Column:
    """Return the micro-batch timestamp, which Spark checkpoints and reuses on retry."""
    return F.current_timestamp()
