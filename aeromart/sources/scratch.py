"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from aeromart.session import is_local_master, using_settings
from aeromart.sources.filesystem import NewFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCOPE_SETTING = "spark.aeromart.scratchScope"


class ScratchTable:
    """A DataFrame materialized to a new folder. As a context manager, it is deleted on exit.

    This truncates the lineage and survives executor loss. It also gives the optimizer accurate
    size statistics, whereas estimation errors would compound across loop iterations.
    """

    def __init__(self, rows: DataFrame, label: str):
        spark = rows.sparkSession
        self._folder = scratch_folder(spark, label)
        rows.write.parquet(self._folder.path)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def discard(self) -> None:
        """Delete the folder. Call this only when the data will not be read again."""
        self._folder.remove()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info) -> None:
        self.discard()


@contextmanager
def scratch_tables(label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames as scratch tables, all deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(ScratchTable(rows, label))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` and return a DataFrame that is valid until its `scratch_scope` exits."""
    return ScratchTable(rows, label).rows


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete, on exit, all scratch data that the session creates inside the `with` block.

    DataFrames returned inside the block must be consumed before it exits.
    """
    folder = scratch_folder(spark, "run")
    try:
        with using_settings(spark, {_SCOPE_SETTING: folder.path}):
            yield
    finally:
        folder.remove()


def scratch_folder(spark: SparkSession, label: str) -> NewFolder:
    """A place that nothing uses yet, under the shared folder named in `spark.checkpoint.dir`."""
    scope_path = spark.conf.get(_SCOPE_SETTING, None)
    return NewFolder(
        spark, scope_path or f"{shared_folder(spark).rstrip('/')}/aeromart", label
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share. Only a session in a single process need not name it."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder and not is_local_master(sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return folder or _process_temp_folder()


@cache
def _process_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="aeromart-")
