"""Prefilter a large table to reduce the shuffle when joining it to a much smaller one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators.sizes import is_broadcastable


def prefilter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Prune rows of `df` whose `key` is absent from the materialized `lookup_df`.

    The key range of `lookup_df` is pushed down to the file scan. If the keys are small enough to
    broadcast, a semi join removes the remaining unmatched rows, still without a shuffle.
    Otherwise some unmatched rows may remain. Matching rows are never dropped.
    """
    keys = lookup_df.select(key)
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    df = df.filter(F.col(key).between(min_key, max_key))
    return (
        df.join(F.broadcast(keys), key, "left_semi") if is_broadcastable(keys) else df
    )
