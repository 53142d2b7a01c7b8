"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from aeromart.llm import near_duplicates
from aeromart.llm.hyperminhash import Sketches, shingle_sets, compute_sketches
from aeromart.llm.near_duplicates import NearDuplicates, band_width
from tests.llm.support import documents, preserves_colliding_columns, random_words


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def brute_force_near_duplicates(rows: list[tuple]) -> Counter:
    sets, groups = [shingles(text) for _, text in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 4 * overlap >= 3 * (len(sets[i]) + len(sets[j]) - overlap):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    id_group_pairs = sorted(
        (row[0], group) for row, group in zip(rows, groups) if row[0] is not None
    )
    canonical_ids = {group: doc_id for doc_id, group in reversed(id_group_pairs)}
    return Counter(
        (
            doc_id,
            len(shingle_set),
            canonical_ids.get(group),
            doc_id == canonical_ids.get(group),
        )
        for (doc_id, _), shingle_set, group in zip(rows, sets, groups)
    )


def replace_random_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [f"new{seed}" if i in positions else word for i, word in enumerate(words)]


def build_sketches(texts: list[list[str]]) -> Sketches:
    sets = shingle_sets(pa.array(map(" ".join, texts)), 5)
    return Sketches.of(compute_sketches(sets), list(map(len, sets)))


@pytest.mark.parametrize("size", [4, 12, 60, 400, 2000])
def test_pairs_at_threshold_share_a_band_and_pass_sketch_filter(size):
    originals = [random_words(seed, size + 4) for seed in range(100)]
    sketches = build_sketches(
        [text for words in originals for text in (words, words[size // 4 :])]
    )
    width, estimates = band_width(0.75), []
    for i in range(0, 200, 2):
        matches = (sketches.registers[i] == sketches.registers[i + 1])[
            : 256 // width * width
        ]
        assert matches.reshape(-1, width).all(axis=1).any()
        assert sketches.may_reach(i, np.array([i + 1]), 0.75).all()
        estimates.append(sketches.jaccard(i, np.array([i + 1, i - 2]))[0])
    assert np.mean(estimates, axis=0) == pytest.approx([0.75, 0], abs=0.015)


def test_handles_edge_cases_transitive_matches_and_exact_threshold(spark):
    base = random_words(1, 44)
    chain = random_words(2, 200)
    long_doc = random_words(3, 100_000)
    texts = [
        *(base, base[10:], random_words(4, 44), random_words(4, 44)[11:]),
        *[chain[start : start + 100] for start in range(90, -1, -10)],
        *(long_doc, long_doc[:-5000]),
    ]
    rows = [(10 + n, " ".join(words)) for n, words in enumerate(texts)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (3, " \n"),
        (4, "Few words"),
        (5, "few\tWORDS "),
    ]
    rows += [
        (6, "few\u00a0words"),
        (7, "É"),
        (8, "é"),
        (None, "few words"),
        (None, "nameless"),
    ]
    rows += [(9, "twice over"), (9, "twice over"), (9, "few words")]
    deduplicator = NearDuplicates(documents(spark, rows))
    assert Counter(
        map(tuple, deduplicator.groups().collect())
    ) == brute_force_near_duplicates(rows)
    deduplicated_rows = deduplicator.deduplicated().collect()
    expected_ids = [None, 1, 2, 3, 4, 6, 7, 8, 9, 10, 12, 13, 14, 24]
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(expected_ids)
    assert preserves_colliding_columns(deduplicated_rows)


def test_hot_buckets_do_not_drop_matches(spark, as_if_huge):
    texts = [
        replace_random_words(random_words(1, 120), seed, 1 + seed % 5)
        for seed in range(90)
    ]
    texts += [
        random_words(2, 60) + random_words(100 + seed // 2, 12 + seed % 13)
        for seed in range(90)
    ]
    texts += [random_words(3, 30)] * 90
    random.Random(0).shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    groups_df = NearDuplicates(documents(spark, rows), tile_places=4).groups()
    assert Counter(map(tuple, groups_df.collect())) == brute_force_near_duplicates(rows)


@pytest.mark.parametrize(
    ("texts", "n_groups"),
    [
        ([random_words(0, 100) + random_words(n + 1, 40) for n in range(400)], 400),
        (
            [replace_random_words(random_words(0, 120), n, 3) for n in range(399)]
            + [random_words(0, 120)],
            1,
        ),
    ],
    ids=["a common passage", "variants that resemble only their original"],
)
def test_hot_bucket_avoids_all_pairs_comparison(spark, monkeypatch, texts, n_groups):
    rows = list(enumerate(map(" ".join, texts)))
    tile_row_counts = []
    original_bucket_tiles = near_duplicates._LinkSearch._bucket_tiles

    def spy_bucket_tiles(search, members_df):
        tile_row_counts.append(original_bucket_tiles(search, members_df).count())
        return original_bucket_tiles(search, members_df)

    monkeypatch.setattr(near_duplicates._LinkSearch, "_bucket_tiles", spy_bucket_tiles)
    groups_df = NearDuplicates(documents(spark, rows), tile_places=2).groups()
    assert groups_df.filter("kept").count() == n_groups and sum(tile_row_counts) < len(
        rows
    )


def test_hot_bucket_iterations_do_not_reprocess_other_buckets(spark, monkeypatch):
    texts = [random_words(0, 100) + random_words(n + 1, 40) for n in range(100)]
    texts += [
        random_words(200 + n // 2, 100) + random_words(400 + n, 20) for n in range(300)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    member_counts = []
    original_still_open = near_duplicates._LinkSearch._still_open

    def spy_still_open(search, members_df, labels, iteration):
        member_counts.append(members_df.count())
        return original_still_open(search, members_df, labels, iteration)

    monkeypatch.setattr(near_duplicates._LinkSearch, "_still_open", spy_still_open)
    groups_df = NearDuplicates(documents(spark, rows), tile_places=2).groups()
    assert Counter(map(tuple, groups_df.collect())) == brute_force_near_duplicates(rows)
    assert len(member_counts) > 1 and sum(member_counts) <= 2 * member_counts[0]


def test_prunes_comparisons_between_groups_sharing_a_passage(spark, monkeypatch):
    texts = [
        random_words(0, 100) + random_words(1 + n % 2, 40) + [f"end{n}"]
        for n in range(200)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    hot_row_counts = []
    original_prune = near_duplicates._LinkSearch._without_loners

    def spy_prune(search, members_df, texts):
        pruned_df = original_prune(search, members_df, texts)
        hot_row_counts.append(pruned_df.filter(search._is_crowded()).count())
        return pruned_df

    monkeypatch.setattr(near_duplicates._LinkSearch, "_without_loners", spy_prune)
    groups_df = NearDuplicates(documents(spark, rows), tile_places=2).groups()
    assert Counter(map(tuple, groups_df.collect())) == brute_force_near_duplicates(
        rows
    ) and hot_row_counts == [0]


def test_empty_input_returns_no_groups(spark):
    deduplicator = NearDuplicates(documents(spark, []))
    assert deduplicator.groups().isEmpty() and deduplicator.deduplicated().isEmpty()
