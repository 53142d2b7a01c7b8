"""Full and partition-level overwrites of tables in the session catalog.

Data is written to a new directory, then the catalog location is updated to point to it. Readers
that query the table by name see either the old or the new version of each partition, never missing
or duplicated rows. No files are deleted.
"""

import json
from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aeromart.sources.filesystem import NewFolder
from aeromart.sources.versioned import NULL_PARTITION, PartitionValue

_METADATA_PROPERTY = "aeromart.notes"


class CatalogTable:
    """The counterpart of `VersionedTable` for a Parquet table registered in the catalog as `name`.

    New files are written under `folder`, which defaults to the database location. Partitions are
    swapped one at a time and the `notes` metadata is committed last, so an interrupted job
    reprocesses all of them on retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        partition_by: str | None = None,
        folder: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.partition_by = partition_by
        self._folder = folder

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def notes(self) -> dict:
        """Return the metadata that jobs recorded after writing, such as progress checkpoints."""
        if not self.exists():
            return {}
        return json.loads(
            dict(self._sql("SHOW TBLPROPERTIES").collect()).get(
                _METADATA_PROPERTY, "{}"
            )
        )

    def partitions(self) -> list[str | None]:
        """Return the values of non-empty partitions as strings, or None for the null partition."""
        if not self.exists():
            return []
        values = self.read().select(self.partition_by).distinct().collect()
        return [None if value is None else str(value) for (value,) in values]

    def read(self) -> DataFrame:
        """Read the current table contents, with the partition column first."""
        df = self.spark.table(self.name)
        return df.select(sorted(df.columns, key=lambda name: name != self.partition_by))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self.replace(self.spark.read.schema(schema).parquet())

    def replace(
        self, df: DataFrame, audit: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Overwrite the table with `df`. `audit` checks the staged data and can raise to abort."""
        is_new = not self.exists()
        is_partitioned = bool(self.partition_by) if is_new else self._is_split(df)
        folder = self._write(df, is_partitioned)
        if audit:
            audit(self.spark.read.schema(df.schema).parquet(folder.path))
        if is_new:
            self._register(df.schema, folder)
        elif is_partitioned:
            self._switch_partitions(folder, self._registered())
        else:
            self._sql("ALTER TABLE", f"SET LOCATION {_quote_sql_string(folder.uri)}")
        self.spark.catalog.refreshTable(self.name)
        return self.read()

    def replace_partitions(
        self,
        df: DataFrame,
        clear: Iterable[PartitionValue] = (),
        notes: dict | None = None,
    ) -> None:
        """Overwrite the partitions in `clear` with `df`, leaving all others unchanged.

        Every row of `df` must belong to one of those partitions. An unpartitioned table is
        rewritten in full, preserving its other rows.
        """
        self.create(df.schema)
        to_clear = {NULL_PARTITION if value is None else str(value) for value in clear}
        if self._is_split(df):
            self._switch_partitions(self._write(df, is_split=True), to_clear)
        else:
            existing_df = self.spark.table(self.name)
            value = F.coalesce(
                existing_df[self.partition_by].cast("string"), F.lit(NULL_PARTITION)
            )
            self.replace(existing_df.filter(~value.isin(to_clear)).unionByName(df))
        if notes:
            merged_notes = _quote_sql_string(json.dumps(self.notes() | notes))
            self._sql(
                "ALTER TABLE",
                f"SET TBLPROPERTIES ('{_METADATA_PROPERTY}' = {merged_notes})",
            )
        self.spark.catalog.refreshTable(self.name)

    def _is_split(self, df: DataFrame) -> bool:
        """Return whether the table is partitioned.

        Raises ValueError if the table is not Parquet, is partitioned by anything other than
        `partition_by`, or has a different schema from `df`.
        """
        table_info = dict(row[:2] for row in self._sql("DESCRIBE EXTENDED").collect())
        columns = self.spark.catalog.listColumns(self.name)
        partition_cols = [column.name for column in columns if column.isPartition]
        if table_info.get("Provider", "").lower() != "parquet":
            raise ValueError(f"{self.name} is not a Parquet table")
        if partition_cols not in ([], [self.partition_by]) or set(
            self.read().dtypes
        ) != set(df.dtypes):
            raise ValueError(
                f"{self.name} has other columns or partitions than the new rows"
            )
        return bool(partition_cols)

    def _write(self, df: DataFrame, is_split: bool) -> NewFolder:
        database, _, table = self.name.rpartition(".")
        catalog = self.spark.catalog
        database = database or catalog.currentDatabase()
        base_path = self._folder or catalog.getDatabase(database).locationUri
        folder = NewFolder(self.spark, f"{base_path}/{table}.loads", "load")
        df.write.parquet(
            folder.path, partitionBy=self.partition_by if is_split else None
        )
        return folder

    def _register(self, schema: StructType, folder: NewFolder) -> None:
        """Create a staging table and rename it only after all of its partitions are registered."""
        staging_table = CatalogTable(self.spark, f"{self.name}_{uuid4().hex}")
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        storage_clause = (
            f"USING parquet {partition_clause} LOCATION {_quote_sql_string(folder.uri)}"
        )
        staging_table._sql(
            "CREATE TABLE", f"({schema.toNullable().toDDL()}) {storage_clause}"
        )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(staging_table.name)
        staging_table._sql("ALTER TABLE", f"RENAME TO {self.name}")

    def _registered(self) -> set[str]:
        return {
            name.partition("=")[2] for (name,) in self._sql("SHOW PARTITIONS").collect()
        }

    def _switch_partitions(self, folder: NewFolder, to_clear: set[str]) -> None:
        """Point the catalog at the partitions in `folder` and drop any others in `to_clear`.

        A partition is repointed before it is dropped, so its old files are not deleted.
        """
        registered = self._registered()
        written = {name.partition("=")[2] for name in folder.names() if "=" in name}
        for value in sorted(written | to_clear & registered):
            literal = "null" if value == NULL_PARTITION else _quote_sql_string(value)
            partition_spec = f"PARTITION ({self.partition_by} = {literal})"
            location = _quote_sql_string(f"{folder.uri}/{self.partition_by}={value}")
            if value in registered:
                self._sql("ALTER TABLE", f"{partition_spec} SET LOCATION {location}")
            else:
                self._sql("ALTER TABLE", f"ADD {partition_spec} LOCATION {location}")
            if value not in written:
                self._sql("ALTER TABLE", f"DROP {partition_spec}")

    def _sql(self, command: str, clauses: str = "") -> DataFrame:
        return self.spark.sql(f"{command} {self.name} {clauses}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
