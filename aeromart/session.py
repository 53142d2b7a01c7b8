"""SparkSession configuration and session-level utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and output readability; no result depends on them.
STARTUP_SETTINGS = {
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
LOCAL_MODE_SETTINGS = {
    # Short queries otherwise spend much of their time zeroing and garbage-collecting memory pages.
    "spark.buffer.pageSize": "2m",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}
QUERY_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition on one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# If spark.executor.cores is unset, an executor may use all of its worker's cores.
_DEFAULT_WORKER_CORES = 32


def build_session(
    name: str = "aeromart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. Omit `master` under spark-submit.

    Values set by the cluster or the caller take precedence over `QUERY_SETTINGS`.
    """
    builder = SparkSession.builder.appName(name).config(map=STARTUP_SETTINGS)
    if master:
        builder.master(master).config(
            map=LOCAL_MODE_SETTINGS if is_local_master(master) else {}
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in QUERY_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local_master(master: str) -> bool:
    """Return whether the master URL runs Spark in single-process local mode."""
    return master == "local" or master.startswith("local[")


def heap_bytes_per_task(spark: SparkSession) -> int:
    """Return the executor heap size in bytes divided by its number of concurrent tasks."""
    sc = spark.sparkContext
    if is_local_master(sc.master):
        memory_key = "spark.driver.memory"
        cores = sc.defaultParallelism
    else:
        memory_key = "spark.executor.memory"
        cores = int(spark.conf.get("spark.executor.cores", str(_DEFAULT_WORKER_CORES)))
    return sc._jsc.getConf().getSizeAsMb(memory_key, "1g") * 1024 * 1024 // cores


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply runtime settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    The actions inherit the caller's job group and tags, so they can be cancelled with its jobs.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
