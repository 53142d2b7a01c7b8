"""Fixed-point iteration over DataFrames."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from aeromart.sources import ScratchTable

# Below this many rows per task, shuffle scheduling overhead exceeds the processing time.
TASK_ROWS_SETTING = "spark.aeromart.minRowsPerLoopTask"
DEFAULT_TASK_ROWS = 250_000


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame], bool],
    label: str,
    steps_at_once: int = 1,
    rows_per_step: int | None = None,
) -> DataFrame:
    """Apply `step` until `has_converged` returns True, with no iteration limit.

    The state is checkpointed every `steps_at_once` steps to truncate lineage and bound
    recomputation after an executor loss. Only the latest checkpoint is retained. `step` must be
    safe to apply after convergence. `rows_per_step`, if known, is an upper bound on the number of
    rows a step processes.
    """
    checkpoint = None
    while True:
        if rows_per_step is not None:
            state = coalesce_for_workload(state, rows_per_step)
        for _ in range(steps_at_once):
            state = step(state)
        previous_checkpoint = checkpoint
        checkpoint = ScratchTable(state, label)
        if previous_checkpoint:
            previous_checkpoint.discard()
        state = checkpoint.rows
        if has_converged(state):
            return state


def coalesce_for_workload(df: DataFrame, workload_rows: int) -> DataFrame:
    """Coalesce `df` to a partition count suited to processing `workload_rows` rows.

    With a single partition, Spark also skips the step's shuffles.
    """
    rows_per_task = int(
        df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    return df.coalesce(1 + workload_rows // rows_per_task)
