"""Test that findings are joined to the correct rows, even when a row is heavily duplicated."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from aeromart.llm.findings import join_findings, row_key
from aeromart.llm.near_duplicates import NearDuplicates
from aeromart.session import using_settings
from aeromart.sources import materialize
from tests.llm.support import documents, preserves_colliding_columns, random_words


def make_skewed_df(spark, hot_row: tuple, other_rows: list[tuple]):
    """Materialize a DataFrame where a third of the rows are `hot_row`, spread across all files."""
    docs = documents(spark, [hot_row] * (len(other_rows) // 2) + other_rows)
    return materialize(docs.repartition(32), "flooded")


@pytest.mark.parametrize("doc_id", [7, None])
def test_join_distributes_hot_key_across_tasks(spark, as_if_huge, doc_id):
    docs = make_skewed_df(
        spark, (doc_id, "marked"), [(n, f"text {n}") for n in range(2000)]
    )
    join_key = row_key("doc_id", "text")
    findings_df = (
        docs.filter("text in ('marked', 'text 1')")
        .select(join_key.alias("key"), "text")
        .distinct()
    )
    one_task_per_file = {"spark.sql.files.minPartitionNum": "32"}
    with using_settings(
        spark, {"spark.sql.adaptive.enabled": "false", **one_task_per_file}
    ):
        joined_df = join_findings(
            docs,
            join_key,
            materialize(findings_df, "marks"),
            lambda row: {"mark": row.text},
        )
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert joined_df.columns == [*docs.columns, "mark"] and preserves_colliding_columns(
        rows
    )
    assert Counter(row.mark for row in rows) == {
        "marked": 1000,
        "text 1": 1,
        None: 1999,
    }
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_removes_exact_and_near_duplicates_of_hot_row(spark, as_if_huge):
    original_text = " ".join(random_words(0, 80))
    distinct_rows = [(n, " ".join(random_words(n, 20))) for n in range(2, 101)]
    docs = make_skewed_df(
        spark, (0, original_text), [(1, f"{original_text} and more"), *distinct_rows]
    )
    actual = NearDuplicates(docs).deduplicated().collect()
    assert sorted(row[:2] for row in actual) == [
        (0, original_text),
        *distinct_rows,
    ] and preserves_colliding_columns(actual)
