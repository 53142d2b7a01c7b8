"""Tests for dual-tree top-k search against brute-force pairwise scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeromart.llm.cover_tree import DualTreeSearch, Node, build_cover_tree
from aeromart.llm.top_k import quantize, top_inner_products
from tests.llm.support import table, with_colliding_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries: dict, data: dict, k: int) -> list[tuple]:
    def get_top_k(query_id: int, query: list) -> list[tuple]:
        scores = [
            (-sum(map(int.__mul__, query, v)), n)
            for n, v in data.items()
            if n != query_id
        ]
        return [
            (query_id, i + 1, n, -score)
            for i, (score, n) in enumerate(sorted(scores)[:k])
        ]

    return [row for query in queries.items() for row in get_top_k(*query)]


def make_clustered_vectors(
    seed: int, count: int, spread: int, scale: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.integers(-scale, scale + 1, (12, 6))
    return centres[rng.integers(12, size=count)] + rng.integers(
        -spread, spread + 1, (count, 6)
    )


@pytest.mark.parametrize(
    ("spread", "scale"), [(5, 1000), (0, 3), (1, 0), (50, 0), (3, 2**29)]
)
def test_search_is_exact_on_clusters_ties_noise_and_large_scores(spread, scale):
    data = make_clustered_vectors(spread, 900, spread, scale)
    ids = np.random.default_rng(0).permutation(900)
    search = DualTreeSearch(ids[:90], data[:90], ids, data, 4, leaf_points=8)
    vectors = dict(zip(ids.tolist(), data.tolist()))
    expected = brute_force_top_k({n: vectors[n] for n in ids[:90].tolist()}, vectors, 4)
    assert list(zip(*search.results())) == [
        (query, n, score) for query, _, n, score in expected
    ]


def test_search_prunes_most_pairs_of_clustered_vectors():
    data = make_clustered_vectors(1, 5000, 20, 1000)
    ids = np.arange(5000)
    assert (
        DualTreeSearch(ids[:1000], data[:1000], ids, data, 5).scored < 0.3 * 1000 * 5000
    )


def test_node_radius_covers_all_descendant_points():
    data = make_clustered_vectors(2, 700, 40, 100)

    def check_subtree(node: Node) -> np.ndarray:
        descendants = (
            np.concatenate(list(map(check_subtree, node.children)))
            if node.children
            else node.points
        )
        assert (
            np.linalg.norm(data[descendants] - node.centre, axis=1).max() <= node.radius
        )
        return descendants

    assert sorted(check_subtree(build_cover_tree(data, leaf_points=8))) == list(
        range(700)
    )


def test_blockwise_search_handles_duplicate_and_invalid_rows(spark):
    valid_vectors = dict(enumerate(make_clustered_vectors(3, 120, 2, 3).tolist()))
    valid_vectors |= {n: [9] * 6 for n in range(120, 180)} | {180: [7], 189: []}
    invalid_rows = [
        (None, [99] * 6),
        (198, None),
        (207, [99, None]),
        (216, [2**40]),
        (0, [99] * 6),
    ]
    df = with_colliding_columns(
        table(
            spark,
            [*valid_vectors.items(), *valid_vectors.items(), *invalid_rows],
            SCHEMA,
        )
    )
    result_df = top_inner_products(df.filter("vec_id % 9 = 0"), df, 3, block_rows=16)
    assert_same_rows(
        result_df,
        brute_force_top_k(
            {n: v for n, v in valid_vectors.items() if n % 9 == 0}, valid_vectors, 3
        ),
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    pair_df = table(spark, [(1, [2]), (2, [-3])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert_same_rows(
        top_inner_products(pair_df, pair_df, 5), [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert (
        top_inner_products(pair_df, empty_df, 5).isEmpty()
        and top_inner_products(empty_df, pair_df, 5).isEmpty()
    )


def test_quantize_floors_values_and_nulls_non_finite_or_out_of_range(spark):
    values = [0.999, -0.001, None, float("nan"), float("-inf"), 1e30]
    df = table(spark, [(values,)], "vector array<float>")
    assert df.select(quantize(F.col("vector"), 256)).first()[0] == [
        255,
        -1,
        *[None] * 4,
    ]
