"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re
from collections import Counter

import pytest

from aeromart.llm.decontamination import Contamination
from tests.llm.support import (
    documents,
    preserves_colliding_columns,
    random_words,
    plan_uses_python,
    table,
)

BENCHMARK_ITEM_WORDS = random_words(1, 25)
BENCHMARK = [
    (1, " ".join(BENCHMARK_ITEM_WORDS)),
    (1, " ".join(BENCHMARK_ITEM_WORDS)),
    (2, ", ".join(BENCHMARK_ITEM_WORDS[12:24])),
    (10, "Éa b_c"),
    (11, "x y x y x y x y x y x"),
    (None, "orphan"),
    (14, "orphan and some more words"),
    (12, " ... "),
    (13, None),
]
DOCS = [
    (1, "-- Before: " + "\n".join(BENCHMARK_ITEM_WORDS[:12]).upper() + "! After."),
    (2, " ".join(BENCHMARK_ITEM_WORDS[:9])),
    (3, " ".join([*BENCHMARK_ITEM_WORDS[:10], "gap", *BENCHMARK_ITEM_WORDS[13:]])),
    (4, "Éa B c, éa b c, Éa b"),
    (4, "another text under the same id"),
    (5, "An orphan."),
    (5, "An orphan."),
    (None, "orphan"),
    (6, None),
    (7, ""),
    (
        8,
        "x y " * 60_000
        + " ".join(random_words(2, 60_000) + BENCHMARK_ITEM_WORDS[-10:]),
    ),
    *[
        (
            100 + n,
            " ".join(random.Random(n).choices(["x y", "x", "y"], [9, 1, 1], k=20)),
        )
        for n in range(30)
    ],
]


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text: str | None) -> tuple[int, int, list[int]]:
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in BENCHMARK
    ):
        n = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_item_ids.add(item_id)
    return len(doc_words), len(matched_positions), sorted(matched_item_ids - {None})


def make_contamination(
    spark, docs=DOCS, benchmark=BENCHMARK, **options
) -> Contamination:
    benchmark_df = table(spark, benchmark, "item_id bigint, text string")
    return Contamination(documents(spark, docs), benchmark_df, **options)


@pytest.fixture(scope="module")
def found(spark) -> Contamination:
    return make_contamination(spark)


def assert_matches_brute_force(contamination: Contamination) -> None:
    report = contamination.report().collect()
    assert Counter((row.doc_id, row.text) for row in report) == Counter(DOCS)
    assert preserves_colliding_columns(report)
    for row in report:
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force_contamination(
            row.text
        )
        assert sum(end - start for start, end in row.passages) == row.n_hit


def test_report_matches_brute_force(found):
    assert_matches_brute_force(found)
    assert not plan_uses_python(found.report())


def test_benchmark_over_broadcast_limit_is_searched_in_chunks(spark, as_if_huge):
    assert_matches_brute_force(make_contamination(spark, max_broadcast_bytes=2500))


def test_drops_only_contaminated_documents(found):
    actual = found.without_documents().collect()
    expected = [row for row in DOCS if not brute_force_contamination(row[1])[1]]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)


def test_removes_passages_and_preserves_remaining_text(found):
    texts = {(row.doc_id, row.text) for row in found.without_passages().collect()}
    assert texts >= {
        (1, "-- Before: After."),
        DOCS[1],
        (3, "gap "),
        (4, "éa b c, Éa b"),
        (5, "An "),
        (None, ""),
        (6, None),
    }


def test_empty_tables(spark):
    assert make_contamination(spark, docs=[]).report().isEmpty()
    assert (
        make_contamination(spark, DOCS[:3], benchmark=[]).without_documents().count()
        == 3
    )
