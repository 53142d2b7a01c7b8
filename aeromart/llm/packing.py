"""Pack document chunks into as few training sequences as possible.

Only the length histogram is collected to the driver, where it is used to build a packing plan.
Spark then ranks the chunks of each length and looks up their placements in the broadcast plan.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.llm.expressions import count_at_most
from aeromart.llm.packing_plan import Plan, plan_sequences
from aeromart.operators.sizes import shuffle_partitions
from aeromart.sources import materialize

_PLACEMENT_FIELDS = ("first_rank", "first_sequence", "first_offset", "side_by_side")


def pack_sequences(
    chunks: DataFrame, capacity: int, order_by: tuple[str, ...] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within it, both contiguous from 0.

    Each `length` must be between 1 and `capacity`. The `order_by` columns determine the placement
    of equal-length chunks; rows that tie on them, including on nulls, still get distinct positions.
    Empty input gives empty output. Existing `sequence_id` and `offset` columns are replaced.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    placements = _build_placements(
        chunks.sparkSession, plan_sequences(_length_histogram(chunks, capacity))
    )
    range_index = count_at_most(F.col("first_rank"), F.col("rank")) - 1
    assigned = (
        _rank_within_length(chunks, order_by)
        .join(F.broadcast(placements), "length")
        .withColumn("at", range_index)
        .withColumns({field: F.get(field, F.col("at")) for field in _PLACEMENT_FIELDS})
    )
    position = F.col("rank") - F.col("first_rank")
    per_seq = F.col("side_by_side")
    return assigned.select(
        "row.*",
        (F.col("first_sequence") + F.call_function("div", position, per_seq)).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + position % per_seq * F.col("length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated `ids` and `lengths` for attention masks."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.aggregate(chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    return packed.groupBy("sequence_id").agg(
        chunks["length"].alias("lengths"), ids.alias("ids")
    )


def _length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in chunks.groupBy(length).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _rank_within_length(chunks: DataFrame, order_by: tuple[str, ...]) -> DataFrame:
    """Assign each `row` a contiguous, zero-based `rank` among rows of the same `length`.

    Chunks are salted and counted per salt, so a common length does not overload a single task.
    """
    n_salts = shuffle_partitions(chunks.sparkSession)
    salt = F.pmod(F.xxhash64(*order_by), F.lit(n_salts)).alias("lot")
    salted = chunks.select(F.struct("*").alias("row"), "length", salt)
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("lot")) - F.col(
        "count"
    )
    rank_offsets = salted.groupBy("length", "lot").count().withColumn("before", offset)
    window = Window.partitionBy("length", "lot").orderBy(
        *[F.col("row")[name] for name in order_by]
    )
    rank = F.col("before") + F.row_number().over(window) - 1
    return salted.join(rank_offsets, ["length", "lot"]).select(
        "row", "length", rank.alias("rank")
    )


def _build_placements(spark: SparkSession, plan: Plan) -> DataFrame:
    """Map each length's rank ranges to sequence positions. `MAX_PATTERNS` bounds the size."""
    ranges: dict[int, list[tuple[int, ...]]] = {}
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for lengths, n_sequences in plan:
        offset = 0
        for length, per_seq in Counter(lengths).items():
            ranges.setdefault(length, []).append(
                (next_rank[length], sequence_id, offset, per_seq)
            )
            next_rank[length] += per_seq * n_sequences
            offset += per_seq * length
        sequence_id += n_sequences
    schema = pa.schema(
        {"length": pa.int64()} | dict.fromkeys(_PLACEMENT_FIELDS, pa.list_(pa.int64()))
    )
    rows = [
        dict(zip(schema.names, (length, *zip(*entries))))
        for length, entries in ranges.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
