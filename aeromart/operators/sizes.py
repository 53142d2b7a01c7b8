"""Size checks for choosing a join strategy: broadcast, shuffled hash or sort-merge."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.session import heap_bytes_per_task

BROADCAST_SETTING = "spark.aeromart.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024

# Measured in on-disk bytes. The in-memory hash table is about six times larger, so the default
# lets it use a fifth of a task's heap.
HASH_JOIN_SETTING = "spark.aeromart.maxHashJoinBytesPerTask"
_HEAP_BYTES_PER_HASHED_BYTE = 30

# Estimates at or above this value come from Spark's placeholder for an unknown size.
_UNKNOWN_BYTES = 2**56
_MAX_LOOKUP_ROWS = 100_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate from file sizes or table statistics; very large if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the broadcast limit."""
    return estimated_bytes(rows) <= _get_int_setting(
        rows, BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
    )


def broadcast_if_small(
    rows: DataFrame, made_from: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if `rows` is within the broadcast limit; otherwise return it unchanged.

    Spark estimates a join's size as the product of its inputs. If `rows` is known to be no larger
    than a source table, pass that table as `made_from` to use its estimate instead.
    """
    return (
        F.broadcast(rows)
        if is_broadcastable(rows if made_from is None else made_from)
        else rows
    )


def broadcast_lookup_if_small(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, for `rows` derived from a `table` that is expected to be small.

    Falls back to a bounded read if the source has no statistics, which is common with connectors.
    """
    size_bytes = estimated_bytes(table)
    if size_bytes >= _UNKNOWN_BYTES:
        size_bytes = _measure_bytes(table)
    can_broadcast = size_bytes <= _get_int_setting(
        table, BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
    )
    return F.broadcast(rows) if can_broadcast else rows


def hash_if_it_fits(rows: DataFrame, made_from: DataFrame | None = None) -> DataFrame:
    """Add a shuffled hash join hint if each partition fits in memory. Assumes no hot keys.

    Spark's fast sort path compares an 8-byte key prefix, which ticket numbers share, so a
    sort-merge join on them takes over twice as long. Larger partitions still use sort-merge, since
    a sort can spill to disk and a hash table cannot.
    """
    if spark_will_broadcast(rows):
        return rows
    spark = rows.sparkSession
    bytes_per_task = estimated_bytes(
        rows if made_from is None else made_from
    ) / shuffle_partitions(spark)
    default_limit = heap_bytes_per_task(spark) // _HEAP_BYTES_PER_HASHED_BYTE
    return (
        rows.hint("shuffle_hash")
        if bytes_per_task <= _get_int_setting(rows, HASH_JOIN_SETTING, default_limit)
        else rows
    )


def spark_will_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is within the session's `autoBroadcastJoinThreshold`."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


@lru_cache(maxsize=16)
def _measure_bytes(table: DataFrame) -> int:
    json_bytes = F.octet_length(F.to_json(F.struct("*")))
    row_count, size_bytes = (
        table.limit(_MAX_LOOKUP_ROWS + 1).agg(F.count("*"), F.sum(json_bytes)).first()
    )
    return _UNKNOWN_BYTES if row_count > _MAX_LOOKUP_ROWS else size_bytes or 0


def _get_int_setting(rows: DataFrame, setting: str, default: int) -> int:
    return int(rows.sparkSession.conf.get(setting, str(default)))
