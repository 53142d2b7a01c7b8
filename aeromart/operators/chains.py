"""Linked list ranking by pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators.iteration import iterate


def compute_chain_positions(edges: DataFrame) -> DataFrame:
    """Return each `node` with the `head` of its chain and its 1-based position, `place`.

    `edges` has one row per node: its ID and its predecessor's ID, or null for a head. Chains must
    have no branches or cycles. Each iteration doubles the pointer distance, so a chain of n nodes
    takes log n iterations. Resolved nodes join to themselves so that heads do not become hot keys.
    """
    initial_state = edges.toDF("node", "before").select(
        "node",
        F.coalesce("before", "node").alias("head"),
        F.isnotnull("before").cast("long").alias("steps"),
        F.isnull("before").alias("is_done"),
    )

    def advance_pointers(state: DataFrame) -> DataFrame:
        is_done = F.col("is_done")
        join_key = F.when(is_done, F.col("node")).otherwise(F.col("head"))
        offset = F.when(is_done, 0).otherwise(F.col("steps"))
        targets = state.select(
            F.col("node").alias("seen"), F.struct("*").alias("further")
        )
        return (
            state.withColumn("seen", join_key)
            .join(targets, "seen")
            .select(
                "node",
                "further.head",
                (F.col("further.steps") + offset).alias("steps"),
                "further.is_done",
            )
        )

    def has_converged(state: DataFrame) -> bool:
        return state.filter(~F.col("is_done")).isEmpty()

    final_state = iterate(
        initial_state, advance_pointers, has_converged, "chains", steps_at_once=2
    )
    return final_state.select("node", "head", (F.col("steps") + 1).alias("place"))
