"""Deduplicate a change feed to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per `key` according to `order_by`, plus any `extra_aggs`.

    Uses an aggregate rather than a window: partial aggregation emits one candidate per key per
    task, even for hot keys, and the same plan works on a stream.
    """
    record = F.struct(*[name for name in df.columns if name != key])
    latest = F.max_by(record, F.struct(*order_by)).alias("latest")
    return (
        df.groupBy(key).agg(latest, *extra_aggs).select("*", "latest.*").drop("latest")
    )
