"""Log tables partitioned by batch ID, so that write cost scales with batch size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.sources.versioned import VersionedTable

BATCH_COLUMN = "batch"
LAST_BATCH = "last_batch"

# Each batch adds a partition. Compact this many into one to limit the partition count.
BATCHES_PER_COMPACTION = 100


def create_log(table: VersionedTable, template_df: DataFrame) -> None:
    """Create `table` with the schema of `template_df` plus the partition column `BATCH_COLUMN`."""
    table.create(template_df.withColumn(BATCH_COLUMN, F.lit(0)).schema)


def append_batch(
    table: VersionedTable,
    rows: DataFrame,
    notes: dict,
    condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Commit `rows` as batch `notes[LAST_BATCH]`. `condense` reduces the rows during compaction."""
    batch_id, compacted_ids = notes[LAST_BATCH], ()
    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        compacted_ids = range(batch_id + 1 - BATCHES_PER_COMPACTION, batch_id)
        rows = condense(rows.unionByName(table.read(compacted_ids).drop(BATCH_COLUMN)))
    table.replace_partitions(
        rows.withColumn(BATCH_COLUMN, F.lit(batch_id)), compacted_ids, notes
    )
