"""Shortest paths by hop count, and earliest arrival times over a timetable.

Both searches run from all source nodes at once, with one join per hop.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators.iteration import iterate
from aeromart.operators.sizes import broadcast_if_small
from aeromart.sources import ScratchTable

_HOPS_PER_CHECKPOINT = 4


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each `origin` to each `destination` over directed `edges`.

    Self-pairs and unreachable pairs are excluded.
    """
    with ScratchTable(
        _build_transitions(edges.toDF("node", "next").distinct()), "moves"
    ) as transitions:
        reached = _all_pairs_bfs(transitions)
    return reached.filter(F.col("hops") > 0).select(
        "origin", F.col("node").alias("destination"), "hops"
    )


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Build unit-cost edges for the frontier and zero-cost self-loops that retain visited nodes."""
    nodes = edges.select(F.explode(F.array("node", "next")).alias("node")).distinct()
    out_edges = edges.select(
        "node", F.lit(True).alias("is_new"), "next", F.lit(1).alias("cost")
    )
    return out_edges.union(
        nodes.select("node", F.explode(F.lit([True, False])), "node", F.lit(0))
    )


def _all_pairs_bfs(transitions: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(transitions)

    def expand_frontier(reached: DataFrame) -> DataFrame:
        return (
            reached.join(lookup, ["node", "is_new"])
            .groupBy("origin", F.col("next").alias("node"))
            .agg(
                F.min(F.col("hops") + F.col("cost")).alias("hops"),
                (F.min("cost") > 0).alias("is_new"),
            )
        )

    nodes = transitions.filter("not is_new").select("node")
    initial_state = nodes.withColumns(
        {"origin": F.col("node"), "hops": F.lit(0), "is_new": F.lit(True)}
    )
    node_count, transition_count = transitions.agg(
        F.count_if(~F.col("is_new")), F.count("*")
    ).first()
    return iterate(
        initial_state,
        expand_frontier,
        _is_frontier_empty,
        "reached",
        _HOPS_PER_CHECKPOINT,
        node_count * transition_count,
    )


def earliest_arrivals(
    origins: DataFrame, timetable: DataFrame, min_transfer_time: timedelta
) -> DataFrame:
    """Return the earliest `arrival` at every reachable `node` for each `search`.

    `origins` has `search`, `node` and `ready`, the earliest departure time. `timetable` lists the
    connections available to each search as `search`, `node`, `next`, `leaves` and `arrives`.
    Transfers take at least `min_transfer_time`. Origin nodes are excluded from the result.
    """

    def relax_edges(reached: DataFrame) -> DataFrame:
        candidates = (
            timetable.join(reached.filter("is_new"), ["search", "node"])
            .filter(F.col("leaves") >= F.col("ready"))
            .select(
                "search",
                F.col("next").alias("node"),
                (F.col("arrives") + F.lit(min_transfer_time)).alias("ready"),
                "is_new",
                F.col("arrives").alias("arrival"),
            )
        )
        # Prefer the existing path on ties, so that only strict improvements propagate.
        return (
            reached.withColumn("is_new", F.lit(False))
            .unionByName(candidates)
            .groupBy("search", "node")
            .agg(F.min(F.struct("ready", "is_new", "arrival")).alias("best"))
            .select("search", "node", "best.*")
        )

    initial_state = origins.withColumns({"is_new": F.lit(True), "arrival": F.lit(None)})
    reached = iterate(initial_state, relax_edges, _is_frontier_empty, "arrivals")
    return reached.select("search", "node", "arrival").dropna()


def _is_frontier_empty(reached: DataFrame) -> bool:
    return reached.filter("is_new").isEmpty()
