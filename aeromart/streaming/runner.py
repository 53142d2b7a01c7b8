"""Write a stream to a table with exactly-once semantics across restarts.

These streams have no watermark because rows can arrive weeks late and must still be counted. State
is therefore never evicted, and state that grows with the input is kept on disk in RocksDB instead
of on the heap.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from aeromart.session import using_settings
from aeromart.sources import Tables, VersionedTable
from aeromart.sources.batch_log import LAST_BATCH

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark disables AQE for stateful streams. Without it, the batch queries that write a micro-batch
# would produce one file per shuffle partition, even for very few rows.
_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings. By default, a stream processes all available data and stops.

    With an `interval` such as "1 minute", it keeps running on a processing-time trigger.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, tables: Tables, name: str) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )
        return tables.stream(name, **options)

    def trigger(self) -> dict:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = TriggerConfig()


def run_stream_to_table(
    table: VersionedTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, dict], None],
    trigger_config: TriggerConfig,
    large_state: bool = False,
) -> None:
    """Call `process_batch(batch_df, commit_metadata)` on each micro-batch's updated aggregate rows.

    `process_batch` must commit the metadata to `table` atomically with its rows. The metadata is
    used to detect and skip batches replayed after a restart. The checkpoint is stored inside the
    table directory so that the two are always moved or retired together.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes().get(LAST_BATCH, -1):
            with using_settings(batch_df.sparkSession, _AQE_SETTINGS):
                process_batch(batch_df, {LAST_BATCH: batch_id})
        else:
            # The batch is already committed, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(**trigger_config.trigger())
    )
    with using_settings(table.spark, _ROCKSDB_SETTINGS if large_state else {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
