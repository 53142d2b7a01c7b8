"""Weighted PageRank, with one join and one aggregation per iteration.

Each node starts with a residual of 1 (the `wave` column), which is damped as it propagates along
each edge. A node's score is proportional to the total mass it accumulates. Mass from dangling
nodes is dropped, since redistributing it uniformly would not change the normalized scores.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators.iteration import iterate
from aeromart.operators.sizes import broadcast_if_small
from aeromart.operators.skew import salted_join
from aeromart.sources import scratch_tables

_STEPS_PER_CHECKPOINT = 16


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return `node` and `score` for distinct (source, destination, weight) edges.

    Scores sum to 1. Iteration stops once the remaining residual can add at most `tolerance`
    to the scores.
    """
    with scratch_tables("links") as checkpoint:
        transitions = checkpoint(
            _build_transitions(
                checkpoint(edges.toDF("node", "next", "weight")), damping
            )
        )
        state = _propagate_scores(transitions, negligible=tolerance * (1 - damping))
    (total,) = state.agg(F.sum("total")).first()
    return state.select("node", (F.col("total") / total).alias("score"))


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Build damped transition weights (`passed`) and self-loops that retain totals (`kept`)."""
    nodes = edges.select(F.explode(F.array("node", "next")).alias("node")).distinct()
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    transitions = salted_join(edges, out_weights, ["node"]).select(
        "node",
        "next",
        (damping * F.col("weight") / F.col("outgoing")).alias("passed"),
        F.lit(0.0).alias("kept"),
    )
    return transitions.union(nodes.select("node", "node", F.lit(0.0), F.lit(1.0)))


def _propagate_scores(transitions: DataFrame, negligible: float) -> DataFrame:
    """Accumulate each node's `total` until the residual-to-total ratio is at most `negligible`."""
    lookup = broadcast_if_small(transitions)
    destination = F.col("next").alias("node")
    total = F.sum((F.col("total") + F.col("wave")) * F.col("kept")).alias("total")
    residual = F.sum(F.col("wave") * F.col("passed")).alias("wave")

    def propagate(state: DataFrame) -> DataFrame:
        return state.join(lookup, "node").groupBy(destination).agg(total, residual)

    def has_converged(state: DataFrame) -> bool:
        residual_mass, total_mass = state.agg(F.sum("wave"), F.sum("total")).first()
        return not residual_mass or residual_mass <= negligible * total_mass

    initial_state = transitions.filter("kept > 0").select(
        "node", F.lit(0.0), F.lit(1.0)
    )
    initial_state = initial_state.toDF("node", "total", "wave")
    return iterate(
        initial_state,
        propagate,
        has_converged,
        "pagerank",
        _STEPS_PER_CHECKPOINT,
        transitions.count(),
    )
