"""Cover trees and dual-tree maximum inner product search over blocks of vectors within a task.

The pruning bound is from Curtin and Ram, Dual-tree Fast Exact Max-Kernel Search, 2014.
"""

from dataclasses import dataclass, field

import numpy as np

from aeromart.llm.batches import run_starts

# The covering radius shrinks by this factor at each level.
_BASE = 1.3

# Below this many points, one matrix multiplication is cheaper than another tree level.
LEAF_POINTS = 64

_NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORES_PER_BATCH = 1 << 21
_ROUNDING_TOLERANCE = 1e-9


@dataclass
class Node:
    """A bounding ball centred on one of the points.

    `points` is only set on leaves. `floor` is the pruning threshold used during a search.
    """

    centre: np.ndarray
    radius: float
    norm: float
    points: np.ndarray | None = None
    children: list["Node"] = field(default_factory=list)
    floor: int = _NO_SCORE


def build_cover_tree(vectors: np.ndarray, leaf_points: int = LEAF_POINTS) -> Node:
    """Build a tree in which each node's children cover its points and have separated centres.

    Children with only a few points are merged into one leaf that shares the parent's centre.
    """
    vectors = vectors.astype(np.float64)

    def make_leaf(centre_idx: int, points: np.ndarray) -> Node:
        radius = np.linalg.norm(vectors[points] - vectors[centre_idx], axis=1).max()
        return Node(
            vectors[centre_idx], radius, np.linalg.norm(vectors[centre_idx]), points
        )

    def build_subtree(points: np.ndarray) -> Node:
        node = make_leaf(points[0], points)
        if len(points) <= leaf_points or node.radius == 0:
            return node
        groups = [
            points[idx]
            for idx in _group_by_radius(
                vectors[points] - node.centre, node.radius / _BASE
            )
        ]
        node.points = None
        node.children = [
            build_subtree(group) for group in groups if 4 * len(group) >= leaf_points
        ]
        if small_groups := [group for group in groups if 4 * len(group) < leaf_points]:
            node.children.append(make_leaf(points[0], np.concatenate(small_groups)))
        return node

    return build_subtree(np.arange(len(vectors)))


def _group_by_radius(vectors: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily split point indices into disjoint groups within `radius` of their first point."""
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    indices = np.arange(len(vectors))
    unassigned = np.ones(len(vectors), bool)
    groups = []
    while len(indices):
        # Compare the next few unassigned points to all others in one matrix multiplication.
        in_radius = (
            sq_norms[:32, None] + sq_norms - 2 * vectors[:32] @ vectors.T <= radius**2
        )
        for centre_idx, covered in enumerate(in_radius):
            if unassigned[centre_idx]:
                groups.append(indices[covered & unassigned])
                unassigned &= ~covered
        indices = indices[unassigned]
        vectors = vectors[unassigned]
        sq_norms = sq_norms[unassigned]
        unassigned = unassigned[unassigned]
    return groups


class DualTreeSearch:
    """Top-`k` inner product search that excludes self-matches and breaks ties by smaller ID.

    Vectors must be integer-valued, with squared norms that fit in 63 bits. `scored` counts the
    inner products computed.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        data_ids: np.ndarray,
        data: np.ndarray,
        k: int,
        leaf_points: int = LEAF_POINTS,
    ):
        # float64 multiplication is much faster, and is exact as long as every sum fits in 53 bits.
        max_score = (
            float(np.abs(queries).max()) * float(np.abs(data).max()) * data.shape[1]
        )
        dtype = np.float64 if max_score < 2**53 else np.int64
        self._queries = queries.astype(dtype)
        self._data = data.astype(dtype)
        self._query_ids = query_ids
        self._data_ids = data_ids
        self._k = k
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self.scored = 0
        self._visit(
            build_cover_tree(queries, leaf_points), build_cover_tree(data, leaf_points)
        )

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matches as parallel arrays of query IDs, data IDs and scores."""
        rows, ranks = np.nonzero(self._scores != _NO_SCORE)
        return self._query_ids[rows], self._ids[rows, ranks], self._scores[rows, ranks]

    def _visit(self, queries: Node, data: Node) -> None:
        """Search a node pair, pruning it if its bound is below the queries' lowest kth score."""
        if _score_upper_bound(queries, data) < queries.floor:
            return
        if queries.children and (not data.children or queries.radius >= data.radius):
            for child in queries.children:
                self._visit(child, data)
            queries.floor = min(child.floor for child in queries.children)
        elif data.children:
            for child in sorted(
                data.children, key=lambda node: -_score_upper_bound(queries, node)
            ):
                self._visit(queries, child)
        else:
            batch_size = max(1, _MAX_SCORES_PER_BATCH // len(data.points))
            for start in range(0, len(queries.points), batch_size):
                self._score(queries.points[start : start + batch_size], data.points)
            queries.floor = self._scores[queries.points, -1].min()

    def _score(self, query_indices: np.ndarray, data_indices: np.ndarray) -> None:
        new_scores = (self._queries[query_indices] @ self._data[data_indices].T).astype(
            np.int64
        )
        new_ids = np.broadcast_to(self._data_ids[data_indices], new_scores.shape)
        new_scores[new_ids == self._query_ids[query_indices, None]] = _NO_SCORE
        self.scored += new_scores.size

        scores = np.hstack([self._scores[query_indices], new_scores])
        is_candidate = scores >= np.partition(scores, -self._k, axis=1)[:, [-self._k]]
        rows = np.nonzero(is_candidate)[0]
        scores = scores[is_candidate]
        ids = np.hstack([self._ids[query_indices], new_ids])[is_candidate]
        top_k = np.lexsort((ids, ~scores, rows))[
            run_starts(rows)[:, None] + np.arange(self._k)
        ]
        self._scores[query_indices], self._ids[query_indices] = (
            scores[top_k],
            ids[top_k],
        )


def _score_upper_bound(queries: Node, data: Node) -> float:
    slack = (
        queries.radius * data.norm
        + data.radius * queries.norm
        + queries.radius * data.radius
    )
    tolerance = _ROUNDING_TOLERANCE * (slack + queries.norm * data.norm)
    return queries.centre @ data.centre + slack + tolerance
