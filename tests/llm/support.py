"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_physical_plan

# Names that collide with the operators' intermediate columns.
COLLIDING_COLUMNS = (
    "key",
    "words",
    "salt",
    "pieces",
    "size",
    "row",
    "length",
    "path",
    "start",
    "a.b",
)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a two-partition, JVM-backed DataFrame that can be read without Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with an extra column for each colliding name."""
    return with_colliding_columns(table(spark, rows, "doc_id bigint, text string"))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def preserves_colliding_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def random_words(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words. In practice, different seeds share no word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    ]


def plan_uses_python(df: DataFrame) -> bool:
    return bool(re.search("Python|InPandas|InArrow|ExistingRDD", get_physical_plan(df)))
