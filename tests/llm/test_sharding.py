"""Tests that shards are balanced, ordered and contiguous regardless of record size or key skew."""

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

from pyspark.sql import functions as F

from aeromart.llm.queries import document_shards, read_table
from aeromart.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    preserves_colliding_columns,
    plan_uses_python,
    table,
    with_colliding_columns,
)
from tests.support import assert_same_rows


def run_sharding(
    spark, rows: list[tuple], num_shards: int, key_type: str = "bigint", **options
):
    df = with_colliding_columns(
        table(spark, rows, f"doc_id bigint, name {key_type}, bytes bigint")
    )
    df = df.withColumn("shard", F.lit("stale"))
    return assign_shards(df, num_shards, F.col("name"), F.col("bytes"), **options)


def collect_ordered_shards(sharded_df) -> list[list]:
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    shards = [list(shard) for _, shard in groupby(rows, lambda row: row.shard)]
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    return shards


def test_each_shard_ends_at_record_nearest_its_target_offset(spark):
    rng = random.Random(1)
    rows = [
        (n, f"{rng.random()}é", int(rng.paretovariate(1.5) * 100))
        for n in range(30_000)
    ]
    shards = collect_ordered_shards(run_sharding(spark, rows, 5, "string"))
    rows.sort(key=lambda row: row[1])
    assert [row.doc_id for shard in shards for row in shard] == [row[0] for row in rows]
    offsets = list(accumulate(size for _, _, size in rows))
    boundaries = [
        min(offsets, key=lambda offset: abs(offset - offsets[-1] * n / 5))
        for n in range(1, 6)
    ]
    assert (
        list(accumulate(sum(row.bytes for row in shard) for shard in shards))
        == boundaries
    )


def test_splits_hot_key_and_keeps_small_groups_together(spark):
    rows = [(n, 500 if n < 3000 else n // 7, 10) for n in range(9000)]
    sharded_df = run_sharding(spark, rows, 8)
    shards = collect_ordered_shards(sharded_df)
    assert all(abs(len(shard) - 9000 / 8) <= 7 for shard in shards)
    shards_per_key = Counter(
        name for shard in shards for name in {row.name for row in shard}
    )
    assert shards_per_key.pop(500) >= 3 and set(shards_per_key.values()) == {1}
    assert_same_rows(run_sharding(spark, rows[::-1], 8), sharded_df)


def test_splits_heavily_duplicated_rows_across_shards(spark):
    rows = [(None, 500, 10)] * 3000 + [(n, n, 10) for n in range(5000)]
    shards = collect_ordered_shards(run_sharding(spark, rows, 8))
    assert [len(shard) for shard in shards] == [1000] * 8
    results = [row for shard in shards for row in shard]
    assert Counter(row[:3] for row in results) == Counter(
        rows
    ) and preserves_colliding_columns(results)
    assert [row.name for row in results] == sorted(name for _, name, _ in rows)


def test_handles_nulls_duplicates_and_oversized_record(spark, tmp_path):
    rows = [(None, None, None)] * 3 + [
        (1, 5, -4),
        (1, 5, -4),
        (2, None, 0),
        (3, 7, 10**12),
    ]
    sharded_df = run_sharding(spark, rows, 4)
    results = [row for shard in collect_ordered_shards(sharded_df) for row in shard]
    assert [row.name for row in results] == [None] * 4 + [
        5,
        5,
        7,
    ] and preserves_colliding_columns(results)
    write_shards(sharded_df, str(tmp_path / "out"))
    columns = ["doc_id", "shard", "slot"]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out"))[columns], sharded_df[columns]
    )


def test_handles_empty_input_and_single_shard(spark):
    assert run_sharding(spark, [], 3).isEmpty()
    assert [
        len(shard)
        for shard in collect_ordered_shards(
            run_sharding(spark, [(1, 1, 1), (2, 2, 2)], 1)
        )
    ] == [2]


def test_query_balances_document_bytes_across_shards(spark, medium):
    sharded_df = document_shards(spark, medium)
    shards = collect_ordered_shards(sharded_df)
    sizes = [sum(row.size for row in shard) for shard in shards]
    assert (
        len(sizes) == 8
        and max(sizes) < 1.1 * min(sizes)
        and not plan_uses_python(sharded_df)
    )
    docs = read_table(spark, medium, "documents").collect()
    texts = {row.doc_id: row.text.encode() for row in docs}
    assert {
        row.doc_id: (row.size, row.text_crc32) for shard in shards for row in shard
    } == {doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()}
