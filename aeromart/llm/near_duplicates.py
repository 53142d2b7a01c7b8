"""Near-duplicate document clustering using LSH banding over HyperMinHash sketches.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes whose registers match within a band share a bucket.
3. Each node is compared with a single hub (a representative node) from its buckets. This links
   near-duplicate clusters of any size in linear time. Oversized buckets retry with their most
   central member, then with further hubs for as long as they keep shrinking.
4. Buckets that remain oversized, e.g. due to boilerplate, are pruned by counting shingles. A node
   that shares too few with the other nodes in those buckets cannot match there and is removed.
5. Buckets that still contain unmatched nodes are split into tiles of bounded size, where those
   nodes are compared with all others. This avoids capping candidates or materializing all pairs.

Each comparison estimates similarity from the sketches, corrected for collisions, then verifies it
on the full shingle sets. The corpus is scanned twice: once to build the sketches, and once to fetch
the texts of nodes that share a bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aeromart.llm import tiles
from aeromart.llm.batches import slice_batches
from aeromart.llm.expressions import null_to_empty
from aeromart.llm.findings import join_findings, row_key, temp_column_name
from aeromart.llm.hyperminhash import (
    BUCKETS,
    REGISTER_DTYPE,
    shingle_sets,
    compute_sketches,
)
from aeromart.operators.components import connected_components
from aeromart.operators.sizes import hash_if_it_fits
from aeromart.operators.skew import salted_join
from aeromart.sources import materialize, scratch_tables

# Maximum false negative rate for a pair exactly at the threshold. Bands are as wide as this allows.
MISS_RATE = 2e-6

# A document takes one tile slot (counted in `places`), plus one more per this many shingles.
_SHINGLES_PER_PLACE = 4096


class NearDuplicates:
    """Near-duplicate clusters: the connected components of the document similarity graph.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set
    of `width`-word shingles, or by its whole word sequence if that is shorter. Two documents are
    similar if the Jaccard index of their sets is greater than or equal to `similarity`.

    Null, empty or blank text has an empty set and forms a singleton cluster. Duplicate rows and
    rows with a null id are clustered by text like any other. Empty input gives empty output.
    `tile_places` limits memory per task and does not affect the result. Texts are never truncated,
    and other columns are ignored regardless of their names.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: float = 0.75,
        width: int = 5,
        id_col: str = "doc_id",
        text_col: str = "text",
        tile_places: int = 256,
    ):
        if not 0.1 <= similarity <= 1 or width < 1:
            raise ValueError("similarity must be from 0.1 to 1, and width at least 1")
        self._docs = docs
        self._id_col = id_col
        self._key = row_key(id_col, text_col)
        texts = docs.select(
            self._key.alias("key"), null_to_empty(text_col).alias("text")
        )
        with scratch_tables("near-duplicates") as store:
            sketches = store(_build_sketches(texts, width))
            nodes = store(_build_nodes(sketches))
            search = _LinkSearch(
                texts, nodes, Fraction(str(similarity)), width, tile_places, store
            )
            canonical_ids = store(_find_canonical_ids(nodes, search.labels()))
            joined = salted_join(
                sketches.drop("sketch"), canonical_ids, ["fingerprint"], "left"
            )
            cluster_id = F.coalesce("leader", "key.id").alias("leader")
            self._groups = materialize(
                joined.select("key", "size", cluster_id), "duplicate-groups"
            )

    def groups(self) -> DataFrame:
        """Return each row's id, `n_shingles`, `component_id` and `kept` flag.

        `component_id` is the smallest id in the cluster, and is null only if all its ids are null.
        Rows with that id are kept.
        """
        return self._groups.select(
            F.col("key.id").alias(self._id_col),
            F.col("size").alias("n_shingles"),
            F.col("leader").alias("component_id"),
            _is_kept().alias("kept"),
        )

    def deduplicated(self) -> DataFrame:
        """Return the kept rows with all their columns, with exact duplicates removed."""
        duplicates = (
            self._groups.groupBy("key")
            .agg(F.count_if(_is_kept()).alias("kept_rows"))
            .where(F.col("kept_rows") != 1)
        )
        duplicates = materialize(duplicates, "duplicates")
        count_col = temp_column_name("kept_rows")
        key_col = temp_column_name("key")
        flagged = join_findings(
            self._docs, self._key, duplicates, lambda row: {count_col: row["kept_rows"]}
        )
        deduped = flagged.where(F.isnull(count_col))
        if not duplicates.where("kept_rows > 1").isEmpty():
            exact_duplicates = flagged.where(F.col(count_col) > 1).withColumn(
                key_col, self._key
            )
            deduped = deduped.union(
                exact_duplicates.dropDuplicates([key_col]).drop(key_col)
            )
        return deduped.drop(count_col)


def band_width(similarity: float) -> int:
    """Return the maximum registers per band that satisfies `MISS_RATE` at this similarity."""
    widths = range(1, BUCKETS // 8 + 1)
    return max(w for w in widths if (1 - similarity**w) ** (BUCKETS // w) <= MISS_RATE)


def _is_kept() -> Column:
    return F.col("key.id").eqNullSafe(F.col("leader"))


def _build_sketches(texts: DataFrame, width: int) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": [len(shingles) for shingles in sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "sketch": compute_sketches(sets),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_batches,
        f"key {key_type}, size bigint, fingerprint binary, sketch binary",
    )


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per labelled node and `shingle`, with the `size` of the node's shingle set."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = [
                shingles.view(np.int64)
                for shingles in shingle_sets(batch["text"], width)
            ]
            yield pa.record_batch(
                {"node": batch["node"], "label": batch["label"], "set": sets}
            )

    sets = texts.mapInArrow(
        shingle_batches, "node bigint, label bigint, set array<bigint>"
    )
    shingle = F.explode("set").alias("shingle")
    return sets.select(
        "node", "label", F.size("set").cast("long").alias("size"), shingle
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set, keyed by its smallest document id.

    Node ids are only stable once materialized. Frequently duplicated texts get lower node ids,
    because they are the likely source of their near-duplicates and therefore the best hubs.
    """
    first = F.min(F.struct(F.isnull("key.id"), "key", "size", "sketch")).alias("first")
    precedence = F.shiftleft(F.floor(F.log2(F.count("*"))), 56).alias("precedence")
    sets = sketches.where("size > 0").groupBy("fingerprint").agg(first, precedence)
    node = (F.monotonically_increasing_id() - F.col("precedence")).alias("node")
    return sets.select(node, "fingerprint", "first.key", "first.size", "first.sketch")


def _find_canonical_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Map each fingerprint to the smallest document id in its connected component."""
    ids = nodes.select("node", "fingerprint", F.col("key.id").alias("id"))
    min_ids = (
        labels.join(ids, "node").groupBy("component").agg(F.min("id").alias("leader"))
    )
    node_min_ids = salted_join(labels, min_ids, ["component"], made_from=labels)
    canonical_id = F.coalesce("leader", "id").alias("leader")
    return ids.join(node_min_ids, "node", "left").select("fingerprint", canonical_id)


@dataclass(frozen=True)
class _LinkSearch:
    """Finds the edges between similar nodes."""

    texts: DataFrame
    nodes: DataFrame
    similarity: Fraction
    width: int
    tile_places: int
    store: Callable[[DataFrame], DataFrame]

    def labels(self) -> DataFrame:
        """Return the `component` of every `node` with at least one edge."""
        members = self.store(self._shared_buckets())
        texts = self._texts_of(members)
        edges = self._confirmed(self._hub_tiles(members), texts)
        members = self._still_open(
            members, connected_components(edges, self.store), turn=0
        )
        if n_unmatched := self._crowd(members):
            members, edges = self._thinned_out(members, edges, texts, n_unmatched)
        edges = edges.union(self._confirmed(self._bucket_tiles(members), texts))
        return connected_components(edges, self.store)

    def _thinned_out(
        self, members: DataFrame, edges: DataFrame, texts: DataFrame, n_unmatched: int
    ) -> tuple[DataFrame, DataFrame]:
        """Shrink oversized buckets by trying more hubs and pruning nodes that cannot match.

        Returns the members of unresolved buckets and all edges found so far. The other buckets
        skip the iterations and are relabelled once at the end.
        """
        deferred = members.where(~self._is_crowded())
        oversized = members.where(self._is_crowded())
        for iteration in count(1):
            to_retry = (
                oversized if iteration > 1 else self._with_central_hubs(oversized)
            )
            edges = edges.union(self._confirmed(self._hub_tiles(to_retry), texts))
            labels = connected_components(edges, self.store)
            oversized = self._still_open(oversized, labels, iteration)
            prev_unmatched = n_unmatched
            n_unmatched = self._crowd(oversized)
            if not n_unmatched or n_unmatched > 0.8 * prev_unmatched:
                break
        if n_unmatched:
            oversized = self._without_loners(oversized, texts)
        return (
            self._still_open(deferred.unionByName(oversized), labels, iteration),
            edges,
        )

    @property
    def _band_width(self) -> int:
        return band_width(float(self.similarity))

    def _shared_buckets(self) -> DataFrame:
        """Return the members of every bucket that has multiple nodes, with the bucket's `hub`."""
        band_bytes = self._band_width * REGISTER_DTYPE.itemsize
        bands = F.sequence(F.lit(0), F.lit(BUCKETS // self._band_width - 1))
        registers = F.substring("sketch", F.col("band") * band_bytes + 1, band_bytes)
        members = self.nodes.withColumn("band", F.explode(bands)).select(
            F.xxhash64("band", registers).alias("bucket"),
            "band",
            "node",
            (1 + F.col("size") / _SHINGLES_PER_PLACE).cast("int").alias("places"),
        )
        hubs = self.store(
            members.groupBy("bucket")
            .agg(F.min("node").alias("hub"), F.count("*").alias("nodes"))
            .where("nodes > 1")
            .drop("nodes")
        )
        shared = salted_join(members, hubs, ["bucket"])
        return shared.withColumns({"label": F.col("node"), "hub_label": F.col("hub")})

    def _still_open(
        self, members: DataFrame, labels: DataFrame, turn: int
    ) -> DataFrame:
        """Return the members of unresolved buckets, i.e. those that still have multiple labels.

        The hub is picked from the most common label. `settled` and `strays` count the tile slots
        used by members with and without that label. A node is in at most one bucket per band, so
        the join to `labels` needs no salting.
        """
        label = F.coalesce("component", "node").alias("label")
        labelled = members.join(hash_if_it_fits(labels), "node", "left")
        members = self.store(labelled.select("bucket", "band", "node", "places", label))
        groups = members.groupBy("bucket", "label").agg(
            F.sum("places").alias("places"),
            F.min_by("node", F.xxhash64(F.lit(turn), "node")).alias("hub"),
        )
        largest_group = F.max(F.struct("places", "label", "hub"))
        buckets = groups.groupBy("bucket").agg(
            largest_group["hub"].alias("hub"),
            largest_group["label"].alias("hub_label"),
            largest_group["places"].alias("settled"),
            (F.sum("places") - largest_group["places"]).alias("strays"),
        )
        return self.store(
            salted_join(members, self.store(buckets.where("strays > 0")), ["bucket"])
        )

    def _is_crowded(self) -> Column:
        """Flag oversized buckets, whose unmatched nodes span too many tiles to compare pairwise."""
        return F.col("strays") > 4 * self.tile_places

    def _crowd(self, members: DataFrame) -> int:
        return members.where(
            self._is_crowded() & (F.col("label") != F.col("hub_label"))
        ).count()

    def _with_central_hubs(self, members: DataFrame) -> DataFrame:
        """Pick each node's most central hub in its oversized buckets, by total bucket size."""
        oversized = members.where(self._is_crowded())
        degree = F.sum(F.col("settled") + F.col("strays")).over(
            Window.partitionBy("node")
        )
        central = F.max(F.struct("company", "node", "label")).alias("central")
        hubs = self.store(
            oversized.withColumn("company", degree).groupBy("bucket").agg(central)
        )
        best_hub = F.max("central")
        return (
            salted_join(oversized, hubs, ["bucket"])
            .groupBy("node", "label")
            .agg(best_hub["node"].alias("hub"), best_hub["label"].alias("hub_label"))
        )

    def _without_loners(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune oversized buckets of nodes that share too few shingles to reach the threshold."""
        oversized = members.where(self._is_crowded())
        nodes = self.store(oversized.select("node", "label").distinct())
        shingles = self.store(_explode_shingles(texts.join(nodes, "node"), self.width))
        shared = F.col("size") - F.col("unshared")
        can_prune = (
            shared * self.similarity.denominator
            < F.col("size") * self.similarity.numerator
        )
        pruned_nodes = self.store(
            self._unshared(shingles).where(can_prune).select("node")
        )
        candidates = oversized.join(hash_if_it_fits(pruned_nodes), "node", "left_anti")
        return members.where(~self._is_crowded()).unionByName(candidates)

    def _unshared(self, shingles: DataFrame) -> DataFrame:
        """Count each node's shingles that are exclusive to its label, omitting nodes with none.

        A shingle found in a single node gets that node from the aggregate. Only shingles shared
        solely within one component are joined back to their nodes, so boilerplate never is.
        """
        exclusive = self.store(
            shingles.groupBy("shingle")
            .agg(
                (F.min("label") == F.max("label")).alias("is_private"),
                F.count("*").alias("holders"),
                *[F.min(name).alias(name) for name in ("node", "size")],
            )
            .where("is_private")
        )
        unique = exclusive.where("holders = 1").select("node", "size")
        multi_node = self.store(exclusive.where("holders > 1").select("shingle"))
        matches = salted_join(shingles, multi_node, ["shingle"], "left_semi").select(
            "node", "size"
        )
        return (
            unique.union(matches)
            .groupBy("node", "size")
            .agg(F.count("*").alias("unshared"))
        )

    def _hub_tiles(self, members: DataFrame) -> DataFrame:
        """Build a tile pairing each unmatched node with the lowest-id hub among its buckets."""
        pairs = (
            members.where(F.col("label") != F.col("hub_label"))
            .groupBy(F.col("node").alias("tile"), "label")
            .agg(
                F.min("hub").alias("hub"),
                F.min_by("hub_label", "hub").alias("hub_label"),
            )
        )
        sides = F.stack(
            F.lit(2), "tile", "label", F.lit(1), "hub", "hub_label", F.lit(2)
        )
        return pairs.select(
            "tile", F.lit(0).alias("band"), sides.alias("node", "label", "side")
        )

    def _bucket_tiles(self, members: DataFrame) -> DataFrame:
        """Split buckets into chunks; pair each unmatched chunk with itself and all later ones."""
        unmatched_chunks, matched_chunks = (
            F.ceil(F.col(slots_col) / self.tile_places)
            for slots_col in ("strays", "settled")
        )
        is_unmatched = F.col("label") != F.col("hub_label")
        node_hash = F.xxhash64("node")
        chunk = F.when(is_unmatched, F.pmod(node_hash, unmatched_chunks)).otherwise(
            unmatched_chunks + F.pmod(node_hash, matched_chunks)
        )
        n_paired_chunks = unmatched_chunks + F.when(
            is_unmatched, matched_chunks
        ).otherwise(0)
        own, other = F.col("own"), F.col("other")
        return (
            members.withColumn("own", chunk)
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_chunks - 1)))
            .select(
                F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)).alias(
                    "tile"
                ),
                "band",
                "node",
                "label",
                F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"),
            )
        )

    def _confirmed(self, tiled: DataFrame, texts: DataFrame) -> DataFrame:
        """Find and verify candidate pairs within each tile, and materialize the resulting edges."""
        tiled = self.store(tiled)
        with_sketches = salted_join(
            tiled, self.nodes.select("node", "size", "sketch"), ["node"]
        )
        propose = partial(
            tiles.propose, similarity=self.similarity, band_width=self._band_width
        )
        candidates = self.store(
            _map_tiles(with_sketches, propose, tiles.CANDIDATES_SCHEMA)
        )
        with_texts = salted_join(candidates, texts, ["node"])
        verify = partial(tiles.verify, similarity=self.similarity, width=self.width)
        return self.store(_map_tiles(with_texts, verify, tiles.LINKS_SCHEMA))

    def _texts_of(self, df: DataFrame) -> DataFrame:
        """Materialize each node's text, as Spark cannot split a skewed join fed by an aggregate."""
        node_keys = self.nodes.select("node", "key").join(
            df.select("node").distinct(), "node"
        )
        texts = join_findings(
            self.texts,
            F.col("key"),
            self.store(node_keys),
            lambda row: {"node": row.node},
        )
        node_texts = texts.where(F.col("node").isNotNull()).select("node", "text")
        return self.store(node_texts.dropDuplicates(["node"]))


def _map_tiles(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    """Map `func` over tiles, range-partitioned for balance as hashing can colocate large tiles."""
    sorted_df = df.repartitionByRange("tile").sortWithinPartitions("tile")
    return sorted_df.mapInArrow(func, from_arrow_schema(schema))
