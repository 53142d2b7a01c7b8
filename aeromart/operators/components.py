"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each node picks the lowest-hash node among itself and its neighbours as its leader, which contracts
a roughly constant fraction of the nodes regardless of graph topology. A chain of n nodes therefore
takes about log n successively smaller levels, and no step collects a whole component or adjacency
list in one task.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators.iteration import coalesce_for_workload
from aeromart.operators.skew import salted_join
from aeromart.sources import materialize, scratch_tables


def connected_components(
    edges: DataFrame,
    materialize_result: Callable[[DataFrame], DataFrame] = partial(
        materialize, label="components"
    ),
) -> DataFrame:
    """Return a materialized `node` to `component` mapping for the two-column `edges`.

    Only nodes connected to another node are included. Each component is identified by one of its
    nodes, chosen deterministically. Pass `materialize_result` to manage the result's storage and
    cleanup yourself.
    """
    levels = []
    with scratch_tables("contraction") as checkpoint:
        edges = checkpoint(_deduplicate_links(edges.toDF("one", "other")))
        while (edge_count := edges.count()) or not levels:
            edges = coalesce_for_workload(edges, edge_count)
            levels.append(checkpoint(_choose_leaders(edges, seed=len(levels))))
            edges = checkpoint(_deduplicate_links(_contract_links(edges, levels[-1])))
        return materialize_result(_resolve_root_leaders(levels))


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    return (
        edges.filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
        )
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node the lowest-hash node among itself and its neighbours as its leader.

    The first level (seed 0) compares raw IDs, so a star centred on its lowest ID contracts in
    one step.
    """
    src_priority, dst_priority = (
        F.xxhash64(F.lit(seed), endpoint) if seed else F.col(endpoint)
        for endpoint in ("one", "other")
    )
    candidates = edges.select(
        F.explode(F.array("one", "other")).alias("node"),
        F.when(src_priority <= dst_priority, F.col("one"))
        .otherwise(F.col("other"))
        .alias("leader"),
        F.least(src_priority, dst_priority).alias("priority"),
    )
    best_candidate = F.min(F.struct("priority", "leader"))
    return candidates.groupBy("node").agg(best_candidate["leader"].alias("leader"))


def _contract_links(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for endpoint in ("one", "other"):
        joined = salted_join(
            joined,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            probe=edges,
        )
    return joined.select("one_leader", "other_leader").toDF("one", "other")


def _resolve_root_leaders(levels: list[DataFrame]) -> DataFrame:
    """Resolve each node's root leader by joining the contraction levels from last to first."""
    components = levels[-1].toDF("node", "component")
    for parent_level, leaders in pairwise(reversed(levels)):
        roots = components.toDF("leader", "component")
        components = salted_join(
            leaders, roots, ["leader"], "left", made_from=parent_level
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return components
