"""Test that skew-safe operators match their standard equivalents and split oversized groups."""

import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeromart.operators import sequences
from aeromart.operators.latest import latest_per_key
from aeromart.operators.ranking import rank_rows, top_n
from aeromart.operators.sequences import SLICE, Sequences
from aeromart.operators.sizes import (
    BROADCAST_SETTING,
    HASH_JOIN_SETTING,
    broadcast_if_small,
    hash_if_it_fits,
)
from aeromart.operators.skew import (
    repartition_unless_skewed,
    find_hot_keys,
    salted_join,
    salted_join_children,
)
from aeromart.operators.statistics import exact_quantiles
from aeromart.session import heap_bytes_per_task, using_settings
from aeromart.sources import materialize
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_tuples,
    get_shuffle_keys,
)

_rng = random.Random(2)
# Half of the rows share one hot key. Values repeat, and both keys and values can be null.
ROWS = [
    (
        _rng.choice(["hot", _rng.choice([None, *map(str, range(40))])]),
        position,
        _rng.choice([None, *range(-9, 30)]),
    )
    for position in _rng.sample(range(10_000), 600)
]


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(
        spark.createDataFrame(ROWS, "key string, position int, value int"), "rows"
    )


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def sequential_scan():
    sorted_rows = sorted(ROWS, key=lambda row: (str(row[0]), row[1]))
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        group = list(group)
        positions = [None, *[position for _, position, _ in group], None]
        for index, row in enumerate(group):
            preceding_values = [
                value for *_, value in group[:index] if value is not None
            ]
            running_values = [
                value for *_, value in group[: index + 1] if value is not None
            ]
            yield (
                *row,
                positions[index],
                positions[index + 2],
                sum(running_values) if running_values else None,
                min(running_values, default=None),
                max(preceding_values, default=None),
            )


def test_scans_match_sequential_reference(rows, any_size):
    scanned = Sequences.of(
        rows.union(rows), ["key"], ["position"], drop_copies=True
    ).scan(
        before=sequences.lag_scan("position"),
        after=sequences.lead_scan("position"),
        total=sequences.running_total("value"),
        lowest=sequences.running_minimum("value"),
        highest=sequences.preceding_maximum("value"),
    )
    scan_cols = ["before.position", "after.position", "total", "lowest", "highest"]
    assert_same_rows(
        scanned.rows().select(*rows.columns, *scan_cols).collect(), sequential_scan()
    )


def test_summarize_aggregates_subgroups_across_slices(rows, any_size):
    bucketed_df = rows.withColumn("part", F.floor(F.col("position") / 3000))
    aggregates = [F.count("*").alias("rows"), F.sum("value").alias("total")]
    actual_df = Sequences.of(bucketed_df, ["key"], ["position"]).summarize(
        ["part"], *aggregates
    )
    assert_same_rows(actual_df, bucketed_df.groupBy("key", "part").agg(*aggregates))


def test_only_hot_key_is_sliced_and_slice_size_is_bounded(rows, as_if_huge):
    slices_df = (
        Sequences.of(rows, ["key"], ["position"]).sliced.groupBy("key", SLICE).count()
    )
    keys, _, sizes = zip(*slices_df.collect())
    assert set(keys) == {"hot"} and max(sizes) <= 40


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, as_if_huge, how):
    for keys in (["hot", "1", "unused", None], ["1", "2"]):
        parents = spark.createDataFrame(list(enumerate(keys)), "number int, key string")
        assert_same_rows(
            salted_join(rows, parents, ["key"], how), rows.join(parents, "key", how)
        )


def test_salted_join_distributes_hot_key_across_partitions(spark, rows, as_if_huge):
    parents = materialize(rows.select("key").distinct(), "parents")
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = (
            salted_join(rows, parents, ["key"]).groupBy(F.spark_partition_id()).count()
        )
        assert max(count for _, count in partition_sizes.collect()) < len(ROWS) / 3


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="full join"):
        salted_join(rows, rows, ["key"], "full")


def test_salted_join_children_matches_left_join(spark, rows, as_if_huge):
    keys = ["hot", "1", "unused", None]
    parents = spark.createDataFrame(list(enumerate(keys)), "number int, key string")
    # Duplicate rows in one partition get the same salt, leaving the other salt buckets empty.
    for children in (
        rows,
        rows.select("key").coalesce(1),
        rows.filter("key = '1'").limit(2),
    ):
        expected_df = parents.join(children, "key", "left")
        assert_same_rows(salted_join_children(parents, children, ["key"]), expected_df)


def test_hot_key_count_is_bounded_by_task_count(spark, as_if_huge):
    hot_keys_df = spark.range(100 * 50).select((F.col("id") % 100).alias("key"))
    assert find_hot_keys(hot_keys_df, ["key"]).table.count() == 4 * 8
    assert find_hot_keys(hot_keys_df.distinct(), ["key"]) is None


@pytest.mark.parametrize(("crowd", "shuffles"), [(50, [["key"]]), (1000, [])])
def test_skips_repartition_only_if_group_exceeds_partition_size(
    spark, as_if_huge, crowd, shuffles
):
    keys_df = spark.range(3000).select(F.greatest("id", F.lit(crowd)).alias("key"))
    assert find_hot_keys(keys_df, ["key"])
    assert get_shuffle_keys(repartition_unless_skewed(keys_df, ["key"])) == shuffles


@pytest.mark.parametrize("bin_width", [1, 7, 1000])
def test_exact_quantiles_match_numpy(rows, bin_width):
    quantiles = {"lowest": 0.0, "third": 1 / 3, "median": 0.5, "highest": 1.0}
    groups = defaultdict(list)
    for key, _, value in ROWS:
        if key is not None and value is not None:
            groups[key].append(value)
    expected = [
        (key, *np.quantile(group, list(quantiles.values())))
        for key, group in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(rows, ["key"], F.col("value"), quantiles, bin_width), expected
    )


def test_ranks_by_measure_then_tiebreakers_with_nulls_last(rows, any_size):
    def sort_key(row: tuple) -> tuple:
        key, position, value = row
        return value is None, -(value or 0), key is None, key or "", position

    expected = [
        (rank, *row) for rank, row in enumerate(sorted(ROWS, key=sort_key), start=1)
    ]
    assert to_tuples(rank_rows(rows, "value", ["key", "position"])) == expected
    assert to_tuples(top_n(rows, 15, "value", ["key", "position"])) == expected[:15]


def test_ranking_handles_int64_boundary_values(spark, any_size):
    sorted_rows = [(2**63 - 1, "d"), (0, "c"), (-(2**63), "b"), (None, "a")]
    df = materialize(
        spark.createDataFrame(sorted_rows, "value long, key string"), "extremes"
    )
    expected = [(rank, *row) for rank, row in enumerate(sorted_rows, start=1)]
    assert to_tuples(rank_rows(df, "value", ["key"])) == expected


def test_latest_per_key_returns_latest_record_including_nulls(rows):
    expected = {row[0]: row for row in sorted(ROWS, key=lambda row: row[1])}
    assert_same_rows(latest_per_key(rows, "key", ["position"]), expected.values())


@pytest.mark.parametrize(
    ("mark", "setting", "join"),
    [
        (broadcast_if_small, BROADCAST_SETTING, "BroadcastHashJoin"),
        (hash_if_it_fits, HASH_JOIN_SETTING, "ShuffledHashJoin"),
    ],
)
def test_join_hint_applies_only_below_size_threshold(
    spark, rows, as_if_huge, mark, setting, join
):
    assert "SortMergeJoin" in get_physical_plan(rows.join(mark(rows, rows), "position"))
    with using_settings(spark, {setting: "1000000"}):
        assert join in get_physical_plan(rows.join(mark(rows, rows), "position"))


@pytest.mark.parametrize(
    ("share", "join"), [(0.01, "ShuffledHashJoin"), (0.1, "SortMergeJoin")]
)
def test_hash_join_threshold_scales_with_heap_size(spark, share, join):
    # With eight bytes per id and eight tasks, the bytes per task equal the number of ids.
    ids = spark.range(int(share * heap_bytes_per_task(spark)))
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert join in get_physical_plan(ids.join(hash_if_it_fits(ids), "id"))


def test_dataframe_without_size_statistics_is_not_broadcast(spark):
    no_stats_df = spark.createDataFrame(ROWS)
    assert "Broadcast" not in get_physical_plan(
        no_stats_df.join(broadcast_if_small(no_stats_df), "_2")
    )
