"""Full load of the booking database into the warehouse."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.operators.statistics import summary_rows
from aeromart.session import run_concurrently
from aeromart.sources import Source, Target, open_tables, open_target
from aeromart.sources.schemas import DATABASE_TABLES


class IncompleteCopyError(RuntimeError):
    """The row count of a copied table does not match its source."""


def warehouse_load(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Copy the eight tables unchanged, and return row and null counts for every column.

    All schemas are validated before anything is written. A copy replaces the previous one only if
    its row count matches the source.
    """
    tables = open_tables(spark, source).check(DATABASE_TABLES)
    warehouse = open_target(spark, target)

    def copy_table(name: str) -> DataFrame:
        check_row_count = partial(require_same_count, name, tables[name])
        return _profile_table(
            name, warehouse.replace(tables[name], name, check_row_count)
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, copy_table, DATABASE_TABLES)
    )


def require_same_count(name: str, original: DataFrame, copy: DataFrame) -> None:
    """Raise IncompleteCopyError if the row counts of `original` and `copy` differ."""
    expected, actual = original.count(), copy.count()
    if actual != expected:
        raise IncompleteCopyError(f"table {name}: copied {actual} rows of {expected}")


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        [
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
        ]
        for column in df.columns
    ]
    return summary_rows(df, column_stats)
