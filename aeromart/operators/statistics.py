"""Descriptive statistics as typed columns, and exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def describe(column: str, quartiles: bool = False) -> list[Column]:
    """Return `count`, `mean`, sample `stddev`, `min` and `max` aggregates, ignoring nulls.

    `quartiles` adds exact `p25`, `p50` and `p75`. Spark holds a group's distinct values in memory
    for these, so use them on summary tables and use `exact_quantiles` on fact tables.
    """
    value = F.col(column).cast("double")
    quartile_cols = []
    if quartiles:
        percentiles = F.percentile(value, [0.25, 0.5, 0.75])
        quartile_cols = [
            percentiles[index].alias(name)
            for index, name in enumerate(["p25", "p50", "p75"])
        ]
    return [
        F.count(column).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.min(column).alias("min"),
        *quartile_cols,
        F.max(column).alias("max"),
    ]


def summary_rows(df: DataFrame, summaries: Sequence[Sequence[Column]]) -> DataFrame:
    """Return one row per list of aggregates in a single pass, even if `df` is empty."""
    summary_array = F.array(*[F.struct(*summary) for summary in summaries])
    return df.agg(summary_array.alias("summaries")).select(F.inline("summaries"))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    bin_width: int,
) -> DataFrame:
    """Compute a linearly interpolated column for each named quantile, per group of non-null `keys`.

    No task processes a whole group. Value counts are pre-aggregated before the shuffle, a histogram
    with bins of `bin_width` locates the target ranks, and only the bins containing them are sorted.
    Null values are ignored, and groups with no values are omitted.
    """
    value_counts = (
        df.select(*keys, value.alias("value"))
        .dropna()
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("copies"))
        .withColumn("bin", F.floor(F.col("value") / bin_width))
    )
    positions = {
        name: (F.col("size") - 1) * quantile for name, quantile in quantiles.items()
    }
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    group_window = Window.partitionBy(*keys)
    target_bins = (
        value_counts.groupBy(*keys, "bin")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("size", F.sum("copies").over(group_window))
        .withColumn("first_rank", _preceding_count(group_window.orderBy("bin")))
        .filter(F.array_contains(F.array(*map(_contains_rank, ranks)), True))
        .drop("copies")
    )
    bin_window = Window.partitionBy(*keys, "bin").orderBy("value")
    candidates = value_counts.join(target_bins, [*keys, "bin"]).withColumn(
        "first_rank", F.col("first_rank") + _preceding_count(bin_window)
    )
    return candidates.groupBy(*keys).agg(
        *[
            _interpolate_quantile(position).alias(name)
            for name, position in positions.items()
        ]
    )


def _preceding_count(window: WindowSpec) -> Column:
    return F.sum("copies").over(window) - F.col("copies")


def _contains_rank(rank: Column) -> Column:
    return (rank >= F.col("first_rank")) & (
        rank < F.col("first_rank") + F.col("copies")
    )


def _interpolate_quantile(position: Column) -> Column:
    value = F.col("value").cast("double")
    lower = F.max(F.when(_contains_rank(F.floor(position)), value))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), value))
    return lower + (upper - lower) * F.max(position - F.floor(position))
