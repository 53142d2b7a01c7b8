"""Hot key detection and salted joins for skewed data.

Counts and sums do not need salting, since Spark partially aggregates them before the shuffle.
Adaptive execution splits some skewed joins, but it measures compressed bytes and so misses skew
from duplicate rows. It also does not split a join fed by an aggregate on the same key. These
operators use row counts instead.

A `probe` is a cheaper DataFrame to use for hot key detection, usually the source table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators.sizes import (
    hash_if_it_fits,
    shuffle_partitions,
    spark_will_broadcast,
)

HOT_GROUP_SETTING = "spark.aeromart.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Operators that share a shuffle hold their hash tables concurrently, up to 700 bytes per row total.
CLUSTERED_ROWS_SETTING = "spark.aeromart.maxClusteredRowsPerTask"
DEFAULT_CLUSTERED_ROWS = 500_000

# Expected number of sampled rows for a group exactly at the hot key threshold.
_SAMPLED_ROWS_PER_SALT_BUCKET = 50

# More salt buckets per task than this would not improve load balancing.
_SALT_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """A broadcast table of hot keys and salt bucket counts (`pieces`), plus the tasks they need."""

    table: DataFrame
    tasks: int
    rows_of_largest: int


@dataclass(frozen=True)
class Probe:
    """A DataFrame and the grouping sets to check for hot keys in a single pass."""

    rows: DataFrame
    key_lists: tuple[tuple[str, ...], ...]

    @classmethod
    def of(cls, rows: "DataFrame | Probe", *key_lists: Sequence[str]) -> "Probe":
        return (
            rows if isinstance(rows, Probe) else cls(rows, tuple(map(tuple, key_lists)))
        )


def find_hot_keys(rows: DataFrame | Probe, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys with too many rows for one task, or None if there are none.

    Group sizes are estimated from a small sample, so the shuffle is minimal. The detected keys
    affect only partitioning, never query results. At most four keys per shuffle partition are
    returned, which bounds the broadcast; any group beyond that limit is smaller than a quarter of
    the average partition.
    """
    probe = Probe.of(rows, keys)
    rows_per_bucket = probe.rows.sparkSession.conf.get(
        HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)
    )
    return _probe_hot_keys(probe, int(rows_per_bucket), _max_salt_buckets(probe.rows))[
        tuple(keys)
    ]


def is_skewed(rows: DataFrame | Probe, keys: Sequence[str]) -> bool:
    """Return whether a hot group is also large relative to the average partition.

    Only such groups cause straggler tasks that justify an extra full shuffle to rebalance.
    """
    hot_keys = find_hot_keys(rows, keys)
    rows = Probe.of(rows, keys).rows
    return hot_keys is not None and hot_keys.rows_of_largest * _max_salt_buckets(
        rows
    ) > _count(rows)


def repartition_unless_skewed(
    rows: DataFrame, keys: Sequence[str], probe: DataFrame | Probe | None = None
) -> DataFrame:
    """Repartition `rows` once for downstream joins on `keys` and groupings that include them.

    Skewed input is returned unchanged, so each operator can pre-aggregate or salt it. Above the
    per-task row limit, the partition count is set explicitly and scales with the row count.
    Otherwise adaptive execution would coalesce partitions by compressed size, which greatly
    underestimates the memory those operators need.
    """
    probe = Probe.of(rows if probe is None else probe, keys)
    spark = rows.sparkSession
    if is_skewed(probe, keys):
        return rows
    rows_per_task = int(
        spark.conf.get(CLUSTERED_ROWS_SETTING, str(DEFAULT_CLUSTERED_ROWS))
    )
    num_partitions = math.ceil(_count(probe.rows) / rows_per_task)
    if num_partitions <= 1:
        return rows.repartition(*keys)
    return rows.repartition(max(num_partitions, shuffle_partitions(spark)), *keys)


def salted_join(
    rows: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | Probe | None = None,
    made_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `parents` (many-to-one), salting hot keys to spread them across tasks.

    Only parent rows with hot keys are replicated, once per salt bucket. Uses a broadcast join
    instead if `parents`, or a source table `made_from` that bounds its size, is small enough.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied parents")
    keys = list(keys)
    size_proxy = parents if made_from is None else made_from
    if spark_will_broadcast(size_proxy) or spark_will_broadcast(parents):
        return rows.join(F.broadcast(parents), keys, how)
    hot_keys = find_hot_keys(rows if probe is None else probe, keys)
    if hot_keys:
        rows = _add_salt(rows, hot_keys, keys)
        parents = _replicate_per_salt(parents, hot_keys, keys)
        keys.append("salt")
    return rows.join(hash_if_it_fits(parents, size_proxy), keys, how).drop("salt")


def salted_join_children(
    parents: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Left join `parents` to `rows` (one-to-many), salting hot keys to spread them across tasks.

    A parent with a hot key is known to have children, so its unmatched replicas are dropped. For
    this to be correct, every key in `probe` must also exist in `rows`.
    """
    keys = list(keys)
    if spark_will_broadcast(rows):
        return parents.join(rows, keys, "left")
    hot_keys = find_hot_keys(rows if probe is None else probe, keys)
    if not hot_keys:
        return hash_if_it_fits(parents).join(rows, keys, "left")
    children = _add_salt(rows, hot_keys, keys).withColumn("is_child", F.lit(True))
    return (
        hash_if_it_fits(_replicate_per_salt(parents, hot_keys, keys), parents)
        .join(children, [*keys, "salt"], "left")
        .join(hot_keys.table, keys, "left")
        .filter(F.col("is_child") | F.isnull("pieces"))
        .drop("salt", "pieces", "is_child")
    )


def _max_salt_buckets(rows: DataFrame) -> int:
    return _SALT_BUCKETS_PER_TASK * shuffle_partitions(rows.sparkSession)


# Cached because several steps of a query often probe the same DataFrame.
@lru_cache(maxsize=16)
def _probe_hot_keys(
    probe: Probe, piece_rows: int, most: int
) -> dict[tuple[str, ...], HotKeys | None]:
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT_BUCKET / piece_rows)
    columns = sorted({key for keys in probe.key_lists for key in keys})
    hot_groups = (
        probe.rows.select(columns)
        .sample(fraction=fraction, seed=0)
        .groupingSets(probe.key_lists, *columns)
        .agg(
            F.grouping_id().alias("left_out"),
            (F.count("*") / fraction).cast("long").alias("size"),
        )
        .filter(F.col("size") > piece_rows)
        .orderBy(F.desc("size"))
        .limit(most * len(probe.key_lists))
        .withColumn(
            "pieces",
            F.least(F.ceil(F.col("size") / piece_rows), F.lit(most)).cast("int"),
        )
        .toArrow()
    )

    def extract_hot_keys(keys: tuple[str, ...]) -> HotKeys | None:
        grouping_id = sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )
        matches = hot_groups.filter(pc.equal(hot_groups["left_out"], grouping_id))[
            :most
        ]
        if not matches.num_rows:
            return None
        hot_keys_df = probe.rows.sparkSession.createDataFrame(
            matches.select([*keys, "pieces"])
        )
        return HotKeys(
            table=F.broadcast(hot_keys_df),
            tasks=min(sum(matches["pieces"].to_pylist()), most),
            rows_of_largest=max(matches["size"].to_pylist()),
        )

    return {keys: extract_hot_keys(keys) for keys in probe.key_lists}


@lru_cache(maxsize=16)
def _count(rows: DataFrame) -> int:
    return rows.count()


def _add_salt(rows: DataFrame, hot_keys: HotKeys, keys: list[str]) -> DataFrame:
    # Use a deterministic salt so that task retries assign each row to the same bucket. Including
    # the partition ID spreads out even exact duplicates.
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.xxhash64(F.spark_partition_id(), *hashable_cols)
    salt = F.when(F.isnull("pieces"), 0).otherwise(
        F.pmod(row_hash, F.col("pieces")).cast("int")
    )
    return (
        rows.join(hot_keys.table, keys, "left").withColumn("salt", salt).drop("pieces")
    )


def _replicate_per_salt(
    parents: DataFrame, hot_keys: HotKeys, keys: list[str]
) -> DataFrame:
    salt = F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1))
    return (
        parents.join(hot_keys.table, keys, "left")
        .withColumn("salt", salt)
        .drop("pieces")
    )
