"""Helpers for joining scan findings back to their source rows."""

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.operators.sizes import broadcast_if_small, is_broadcastable
from aeromart.operators.skew import find_hot_keys, salted_join


def row_key(id_col: str, text_col: str) -> Column:
    """Build a compact join key from the ID and text hash, so IDs may be null or duplicated."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def temp_column_name(label: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{label}_{uuid4().hex[:8]}"


def join_findings(
    df: DataFrame,
    key: Column,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `findings` to `df` and add the columns returned by `build_columns`.

    `build_columns` receives the matching finding as a struct, or null if there is no match.
    `findings` must be materialized and unique on its `key` column, a `row_key`. It is broadcast
    when small enough, which avoids shuffling the text. Otherwise, hot keys are salted across tasks.
    The initial skew check reads only the IDs, to avoid scanning the text.
    """
    key_col = temp_column_name("key")
    finding_col = temp_column_name("found")
    values = F.struct(*findings.drop("key").columns)
    packed = findings.select(F.col("key").alias(key_col), values.alias(finding_col))
    if is_broadcastable(findings) or not find_hot_keys(
        df.select(key["id"].alias("id")), ["id"]
    ):
        lookup = broadcast_if_small(packed, made_from=findings)
        joined = df.withColumn(key_col, key).join(lookup, key_col, "left")
    else:
        wrapped = df.select(key.alias(key_col), F.struct("*").alias("row"))
        joined = salted_join(wrapped, packed, [key_col], "left", made_from=findings)
        joined = joined.select("row.*", finding_col)
    return joined.withColumns(dict(build_columns(F.col(finding_col)))).drop(
        key_col, finding_col
    )
