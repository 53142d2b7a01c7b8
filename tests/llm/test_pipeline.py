"""Tests that each pipeline stage applies only its intended changes. All texts are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aeromart.sources import scratch
from tests.llm.support import (
    preserves_colliding_columns,
    random_words,
    table,
    with_colliding_columns,
)
from tests.support import get_physical_plan

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = " ".join(random_words(1, 12))


def make_document(
    doc_id: int | None, words: list[str], lang: str | None = "en"
) -> tuple:
    return doc_id, " ".join(words), lang, "feed", len(" ".join(words))


DOCS = [
    make_document(1, random_words(2, 200)),
    make_document(2, random_words(2, 195)),
    make_document(3, [*random_words(3, 80), QUESTION]),
    make_document(4, [*random_words(4, 80), "someone@mail.test"]),
    make_document(5, random_words(5, 80, "qrstuv"), "de"),
    make_document(6, random_words(6, 80, "qrstuv"), None),
    make_document(7, random_words(7, 30_000)),
    make_document(7, random_words(7, 30_000)),
    make_document(None, random_words(8, 80)),
    (8, " ".join(random_words(9, 80)), "en", None, None),
    make_document(9, ["12345", "###"]),
    make_document(10, []),
    (11, None, None, None, None),
]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    table(spark, DOCS, SCHEMA).write.parquet(f"{path}/documents.parquet")
    benchmark_df = table(spark, [(1, QUESTION)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def docs_without(*indices: int) -> list[tuple]:
    return [row for i, row in enumerate(DOCS) if i not in indices]


EXPECTED = {
    "language_id": [
        *docs_without(5, 10, 11, 12),
        make_document(6, random_words(6, 80, "qrstuv"), "de"),
    ],
    "near_dedup": docs_without(1, 7),
    "decontamination": docs_without(2),
    "pii": [*docs_without(3), make_document(4, [*random_words(4, 80), "[EMAIL]"])],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_stage_applies_only_expected_changes(spark, folder, name):
    docs_df = with_colliding_columns(table(spark, DOCS, SCHEMA))
    result_df = STAGES[name](spark, docs_df, folder)
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and preserves_colliding_columns(rows)
    assert sorted((row[:5] for row in rows), key=repr) == sorted(
        EXPECTED[name], key=repr
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, folder, name):
    assert STAGES[name](spark, table(spark, [], SCHEMA), folder).isEmpty()


def test_packs_only_documents_that_pass_every_stage(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder).filter(F.col("piece") == 0)
    assert [row.doc_id for row in packed_df.orderBy("doc_id").collect()] == [
        None,
        1,
        4,
        5,
        6,
        7,
        8,
    ]


def test_near_dedup_joins_buckets_to_labels_once(spark, folder, monkeypatch):
    plans = []
    original_scratch_table = scratch.ScratchTable

    def spy_scratch_table(df, label):
        if "bucket" in df.columns:
            plans.append(get_physical_plan(df))
        return original_scratch_table(df, label)

    monkeypatch.setattr(scratch, "ScratchTable", spy_scratch_table)
    deduplicated_df = STAGES["near_dedup"](spark, table(spark, DOCS, SCHEMA), folder)
    assert deduplicated_df.count() == len(EXPECTED["near_dedup"])
    assert len(re.findall(r"\[node#\w+\]\nJoin type: LeftOuter", "".join(plans))) == 1
