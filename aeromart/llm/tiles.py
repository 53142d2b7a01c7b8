"""Generate candidate pairs from sketches and verify them on full shingle sets, one tile at a time.

A tile is a group of documents small enough for one task. Both steps read a partition sorted by
`tile`. A row's `label` identifies the connected component its `node` is already known to belong to,
and rows with the same label are never compared.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa

from aeromart.llm.batches import slice_batches
from aeromart.llm.hyperminhash import Sketches, shingle_sets

CANDIDATES_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "node": pa.int64(),
        "label": pa.int64(),
        "partners": pa.list_(pa.int64()),
    }
)
LINKS_SCHEMA = pa.schema({"one": pa.int64(), "other": pa.int64()})

_BATCH_ROWS = 2048


def propose(
    batches: Iterable[pa.RecordBatch], similarity: Fraction, band_width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows needed to verify each tile, with the candidate `partners` of each row.

    Rows on `side` 1 are compared with rows on side 2, and rows on side 0 with each other. A pair
    that also collides in an LSH band before the tile's `band` is left to that earlier band's tile.
    """

    def find_candidates(rows: list[dict]) -> Iterator[dict]:
        sketches = Sketches.of(
            [row["sketch"] for row in rows], [row["size"] for row in rows]
        )
        nodes, labels, sides = (
            np.array([row[name] for row in rows]) for name in ("node", "label", "side")
        )
        earlier_bands = sketches.registers[:, : rows[0]["band"] * band_width]
        partners: dict[int, list[int]] = {}
        for idx in np.flatnonzero(sides != 2):
            is_eligible = sides == 2 if sides[idx] else np.arange(len(rows)) > idx
            candidates = np.flatnonzero(is_eligible & (labels != labels[idx]))
            candidates = candidates[
                sketches.may_reach(idx, candidates, float(similarity))
            ]
            if len(candidates) and earlier_bands.size:
                matches = (earlier_bands[candidates] == earlier_bands[idx]).reshape(
                    len(candidates), -1, band_width
                )
                candidates = candidates[~matches.all(axis=2).any(axis=1)]
            if len(candidates):
                partners = dict.fromkeys(candidates.tolist(), []) | partners
                partners[idx] = nodes[candidates].tolist()
        return (
            rows[idx] | {"partners": partner_nodes}
            for idx, partner_nodes in partners.items()
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    return _to_record_batches(
        (row for tile in _group_by_tile(rows) for row in find_candidates(tile)),
        CANDIDATES_SCHEMA,
    )


def verify(
    batches: Iterable[pa.RecordBatch], similarity: Fraction, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield links between labels verified on full shingle sets, skipping already connected pairs."""

    def find_links(rows: list[dict]) -> Iterator[dict]:
        rows_by_node = {row["node"]: row for row in rows}
        parents = {row["label"]: row["label"] for row in rows}

        def find_root(label: int) -> int:
            while parents[label] != label:
                parents[label] = label = parents[parents[label]]
            return label

        for row in rows:
            for partner in map(rows_by_node.get, row["partners"]):
                root = find_root(row["label"])
                partner_root = find_root(partner["label"])
                if root != partner_root and _are_similar(
                    row["shingles"], partner["shingles"], similarity
                ):
                    parents[partner_root] = root
                    yield {"one": root, "other": partner_root}

    rows = (
        row | {"shingles": shingles}
        for batch in slice_batches(batches)
        for row, shingles in zip(
            batch.drop_columns("text").to_pylist(), shingle_sets(batch["text"], width)
        )
    )
    return _to_record_batches(
        (link for tile in _group_by_tile(rows) for link in find_links(tile)),
        LINKS_SCHEMA,
    )


def _are_similar(left: np.ndarray, right: np.ndarray, similarity: Fraction) -> bool:
    intersection_size = int(
        (right.take(right.searchsorted(left), mode="clip") == left).sum()
    )
    union_size = len(left) + len(right) - intersection_size
    return (
        intersection_size * similarity.denominator >= union_size * similarity.numerator
    )


def _group_by_tile(rows: Iterable[dict]) -> Iterator[list[dict]]:
    return (list(tile) for _, tile in groupby(rows, itemgetter("tile")))


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
