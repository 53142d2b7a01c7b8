"""Test iterative graph operators against reference solutions on graphs that stress convergence."""

import random
from collections import defaultdict

import numpy as np
import pytest

from aeromart.operators.components import connected_components
from aeromart.operators.pagerank import pagerank
from aeromart.operators.paths import shortest_path_lengths
from aeromart.plans.network import airport_network_importance, earliest_arrival_from_hub
from tests.support import (
    SQL,
    assert_same_rows,
    flight,
    to_tuples,
    run_sql,
    write_tables,
)

_rng = random.Random(3)
GRAPHS = {
    "long chain": [(node, node + 1) for node in range(600)],
    "star": [(0, node) for node in range(300)],
    "scattered": [(_rng.randrange(400), _rng.randrange(400)) for _ in range(260)],
}


def solve_pagerank(edges: list[tuple]) -> list[tuple]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    num_nodes = len(nodes)
    if not num_nodes:
        return []
    weights = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return list(zip(nodes, scores.tolist()))


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_disjoint_set_reference(spark, shape):
    expected = []
    for edge in (set(edge) for edge in GRAPHS[shape] if edge[0] != edge[1]):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    actual = defaultdict(list)
    edges = spark.createDataFrame(GRAPHS[shape], "a long, b long")
    for node, component in connected_components(edges).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_shortest_paths_traverse_entire_directed_cycle(spark):
    num_nodes = 14
    edges = spark.createDataFrame(
        [(n, (n + 1) % num_nodes) for n in range(num_nodes)] + [(3, 3), (0, 1)]
    )
    expected = [
        (a, b, (b - a) % num_nodes)
        for a in range(num_nodes)
        for b in range(num_nodes)
        if a != b
    ]
    assert_same_rows(shortest_path_lengths(edges), expected)


def test_pagerank_with_cycles_sources_and_dangling_nodes(spark):
    edges = [
        *[(node, (node + 1) % 5, 1) for node in range(5)],
        *[(5, 0, 3), (5, 6, 1), (7, 8, 2), (8, 7, 9), (9, 7, 1), (9, 5, 4)],
    ]
    assert_same_rows(pagerank(spark.createDataFrame(edges)), solve_pagerank(edges))


def test_pagerank_with_hub_exceeding_task_row_limit(spark, as_if_huge):
    edges = [(0, node, node) for node in range(1, 60)] + [
        (node, 0, 1) for node in range(1, 6)
    ]
    assert_same_rows(pagerank(spark.createDataFrame(edges)), solve_pagerank(edges))


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_airport_importance_matches_exact_pagerank(spark, request, tables):
    folder = request.getfixturevalue(tables)
    routes_sql = """SELECT departure_airport, arrival_airport, count(*) FROM flights
        WHERE status <> 'Cancelled' AND departure_airport <> arrival_airport GROUP BY ALL"""
    expected = solve_pagerank(to_tuples(run_sql(routes_sql, folder)))
    assert_same_rows(airport_network_importance(spark, folder), expected)


def test_earliest_arrival_uses_faster_multi_leg_route_for_connections(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        flights=[
            flight(1, "HUB-CCC", "2024-01-01 20:00"),
            flight(2, "HUB-AAA", "2024-01-01 00:00"),
            flight(3, "AAA-BBB", "2024-01-01 01:45"),
            flight(4, "BBB-CCC", "2024-01-01 03:30"),
            flight(5, "CCC-DDD", "2024-01-01 05:15"),
            flight(6, "DDD-EEE", "2024-01-01 06:59:59"),
            flight(7, "DDD-HUB", "2024-01-01 08:00"),
            flight(8, "HUB-FFF", "2024-01-03 23:00"),
        ],
    )
    result = earliest_arrival_from_hub(spark, folder).toArrow()
    assert_same_rows(result, run_sql(SQL["earliest_arrival_from_hub"], folder))
    assert set(result["airport_code"].to_pylist()) == {
        "AAA",
        "BBB",
        "CCC",
        "DDD",
        "FFF",
    }
