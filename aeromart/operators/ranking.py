"""Ranking operators that add a 1-based `place` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, measure: str, tiebreakers: Sequence[str]) -> DataFrame:
    """Rank rows by `measure` descending, then unique `tiebreakers` ascending, all with nulls last.

    Runs in a single task, so use it only for summaries that do not grow with traffic, such as one
    row per aircraft type or city pair. Use `Sequences` for those that do.
    """
    return _add_row_numbers(df, _rank_sort_keys(measure, tiebreakers))


def top_n(df: DataFrame, n: int, measure: str, tiebreakers: Sequence[str]) -> DataFrame:
    """Return the top `n` rows in `rank_rows` order. Each task emits only its local top `n`."""
    sort_keys = _rank_sort_keys(measure, tiebreakers)
    return _add_row_numbers(df.orderBy(sort_keys).limit(n), sort_keys)


def _add_row_numbers(small_df: DataFrame, sort_keys: list[Column]) -> DataFrame:
    row_number = F.row_number().over(Window.orderBy(sort_keys))
    return small_df.select(row_number.alias("place"), *small_df.columns)


def _rank_sort_keys(measure: str, tiebreakers: Sequence[str]) -> list[Column]:
    """Return keys that produce the ranking order when all are sorted ascending."""
    # Negating the minimum integer overflows to null, but it still sorts before actual nulls.
    keys = [F.try_subtract(F.lit(0), measure), *map(F.col, tiebreakers)]
    return [F.isnull(measure), *[expr for key in keys for expr in (key.isNull(), key)]]
