"""Exact top-k maximum inner product search using cover trees over query and data blocks.

Both inputs are hash-partitioned into blocks by id, so duplicate vectors are distributed evenly.
Each (query block, data block) pair is searched in one task, and only its local top-k results are
passed to the global ranking.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.llm.cover_tree import DualTreeSearch
from aeromart.operators.sizes import shuffle_partitions
from aeromart.sources import materialize

BLOCK_ROWS = 16_384
BLOCK_COMPONENTS = 2 * 1024 * 1024


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`, or null if non-finite or out of range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, 1-based `rank`, the data id and `score`.

    Ids and components must be integers. Ties are broken by the smaller id, and a query never
    matches its own id. If there are fewer than `k` candidates, all are returned, so the result is
    empty if either input is empty.

    Rows are dropped if the id, the vector or any component is null, or if the norm is at least
    2^31, where scores could overflow a long. Shorter vectors are zero-padded. Rows are deduplicated
    by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = data.sparkSession
    queries, data = (_prepare_vectors(df, id_col, vector_col) for df in (queries, data))
    (n_queries, query_width), (n_data, data_width) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in (queries, data)
    )
    width = max(query_width or 1, data_width or 1)
    block_rows = max(1, min(block_rows, BLOCK_COMPONENTS // width))
    n_query_blocks = math.ceil(n_queries / block_rows) or 1
    parallelism = spark.sparkContext.defaultParallelism
    n_data_blocks = max(
        math.ceil(n_data / block_rows), math.ceil(parallelism / n_query_blocks)
    )

    def search_block_pair(block_pair: pa.Table) -> pa.Table:
        is_query = block_pair["is_query"].to_numpy()
        matches = [np.empty(0, np.int64)] * 3
        if is_query.any() and not is_query.all():
            ids = block_pair["id"].to_numpy()
            vectors = _to_matrix(block_pair["vector"], width)
            search_inputs = (
                ids[is_query],
                vectors[is_query],
                ids[~is_query],
                vectors[~is_query],
            )
            matches = DualTreeSearch(*search_inputs, k).results()
        return pa.table(list(matches), ["query_id", "id", "score"])

    block_pairs = _replicate_across_blocks(queries, data, n_query_blocks, n_data_blocks)
    n_partitions = min(
        n_query_blocks * n_data_blocks, max(parallelism, shuffle_partitions(spark))
    )
    candidates = (
        block_pairs.repartitionById(n_partitions, "task")
        .groupBy("task", "meeting")
        .applyInArrow(search_block_pair, "query_id bigint, id bigint, score bigint")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_col), "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_vectors = df.filter(F.col("id").isNotNull() & (squared_norm < 2.0**62))
    return materialize(
        valid_vectors.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _replicate_across_blocks(
    queries: DataFrame, data: DataFrame, n_query_blocks: int, n_data_blocks: int
) -> DataFrame:
    """Assign each row to a block and replicate it once per block of the other input."""

    def replicate(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ) -> DataFrame:
        return df.select(
            "*",
            F.lit(block_col == "query_block").alias("is_query"),
            F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias(block_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1))).alias(
                other_block_col
            ),
        )

    replicated = replicate(
        queries, "query_block", n_query_blocks, "data_block", n_data_blocks
    ).unionByName(
        replicate(data, "data_block", n_data_blocks, "query_block", n_query_blocks)
    )
    pair_id = F.col("query_block") * n_data_blocks + F.col("data_block")
    task_id = (pair_id % (2**31 - 1)).cast("int")
    return replicated.select(
        task_id.alias("task"), pair_id.alias("meeting"), "is_query", "id", "vector"
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix
