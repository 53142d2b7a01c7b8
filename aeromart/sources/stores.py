"""Table storage backends: a folder of files, a catalog database, or a Spark connector."""

import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aeromart.sources.catalog_table import CatalogTable
from aeromart.sources.filesystem import Location, NewFolder
from aeromart.sources.schemas import (
    SCHEMAS,
    SchemaError,
    declared_types_for,
    file_matches_schema,
)
from aeromart.sources.scratch import scratch_folder
from aeromart.sources.versioned import COMMITS_FOLDER, VersionedTable

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Text formats are untyped, so fail fast on values that do not parse as their declared type.
# The CSV dialect is RFC 4180, with \N for null to distinguish nulls from empty strings.
_CSV_OPTIONS = {"header": "true", "escape": '"', "nullValue": "\\N"}
TEXT_READ_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "mode": "FAILFAST", "enforceSchema": "false"},
    "json": {"mode": "FAILFAST"},
}
TEXT_WRITE_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": _TIMESTAMP_FORMAT,
    },
    "json": {"ignoreNullFields": "false", "timestampNTZFormat": _TIMESTAMP_FORMAT},
}

WRITE_MODES = ("append", "errorifexists")

Audit = Callable[[DataFrame], None]


@dataclass(frozen=True, kw_only=True)
class Store(ABC):
    """Base class for table storage. `names` optionally maps logical to physical table names."""

    names: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def stored_name(self, table: str) -> str:
        return self.names.get(table, table)

    @abstractmethod
    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table as stored, without schema validation."""

    def read_as(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read back a table that was written with `schema`."""
        return self.read(spark, table).to(schema.toNullable())

    @abstractmethod
    def read_stream(self, spark: SparkSession, table: str, **options: str) -> DataFrame:
        """Read the table as a stream, without schema validation."""

    def write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        """Append to a table, creating it if needed. `errorifexists` fails if it already exists."""
        if mode not in WRITE_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}"
            )
        self._save(df, table, mode)

    def replace(
        self, df: DataFrame, table: str, audit: Audit | None = None
    ) -> DataFrame:
        """Overwrite the table in a layout standard readers support and return the stored data.

        `audit` runs on the written data before it is published and can reject it by raising.
        """
        raise TypeError(
            "this job replaces its tables, so its target must be a folder or a catalog"
        )

    def table(
        self, spark: SparkSession, table: str, partition_by: str | None = None
    ) -> VersionedTable | CatalogTable:
        """Return a table handle that supports incremental partition overwrites."""
        raise TypeError(
            "this job replaces partitions, so its target must be a folder or a catalog"
        )

    @abstractmethod
    def _save(self, df: DataFrame, table: str, mode: str) -> None: ...


@dataclass(frozen=True)
class FolderStore(Store):
    """A store with each table at `<root>/<name>.<format>`, falling back to `<root>/<name>`.

    A table can be a file or a folder. Its physical name may also be a full path outside `root`.
    """

    root: str | os.PathLike
    format: str = "parquet"

    def path(self, table: str) -> str:
        name = self.stored_name(table)
        return name if "/" in name else f"{os.fspath(self.root).rstrip('/')}/{name}"

    def table(
        self, spark: SparkSession, table: str, partition_by: str | None = None
    ) -> VersionedTable:
        return VersionedTable(spark, self.path(table), partition_by)

    def has(self, spark: SparkSession, table: str) -> bool:
        return self._current(spark, table).exists()

    def replace(
        self, df: DataFrame, table: str, audit: Audit | None = None
    ) -> DataFrame:
        """Stage the new files and rename them into place, archiving the old ones in `_replaced`."""
        spark = df.sparkSession
        current = self._locate(spark, table)
        archive = self._beside(spark, table, "_replaced")
        staging = NewFolder(spark, self._beside(spark, table, "_incoming").path, "load")
        try:
            df.write.save(
                staging.path, self.format, **self._options(TEXT_WRITE_OPTIONS)
            )
            if audit:
                audit(self._load(spark, staging, df.schema))
            if current.exists():
                archive_number = max(map(int, archive.names()), default=0) + 1
                _swap(current, staging, aside=archive / f"{archive_number:010d}")
            else:
                staging.move_to(current)
        finally:
            staging.remove()
        return self._load(spark, current, df.schema)

    def replaced_paths(self, spark: SparkSession, table: str) -> list[str]:
        """Return the paths of archived copies, oldest first. The library never deletes them."""
        archive = self._beside(spark, table, "_replaced")
        return [f"{archive.path}/{name}" for name in archive.names()]

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        location = self._current(spark, table)
        is_local = location.is_local_file()
        if not is_local and (location / COMMITS_FOLDER).exists():
            return VersionedTable(spark, location.path).read()
        reader = spark.read.format(self.format).options(
            **self._options(TEXT_READ_OPTIONS)
        )
        if table not in SCHEMAS:
            return reader.load(location.path)
        if self.format in TEXT_READ_OPTIONS:
            reader.schema(declared_types_for(table, reader.load(location.path).columns))
        elif (
            self.format == "parquet"
            and is_local
            and file_matches_schema(location.path, table)
        ):
            # Skip schema inference: Spark's job to read the footer takes as long as a small query.
            reader.schema(SCHEMAS[table])
        return reader.load(location.path)

    def read_as(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        return self._load(spark, self._current(spark, table), schema)

    def read_stream(self, spark: SparkSession, table: str, **options: str) -> DataFrame:
        location = self._locate(spark, table)
        if not location.exists():
            raise SchemaError(f"table {table}: not found at {location.path}")
        if (location / COMMITS_FOLDER).exists():
            raise ValueError(
                f"{location.path} is replaced as a whole and cannot be streamed"
            )
        schema = (
            SCHEMAS[table] if location.is_empty() else self.read(spark, table).schema
        )
        path = location.path
        if location.is_file():
            # File streams require a folder or a glob, so express a single file as a glob.
            folder, name = path.rsplit("/", 1)
            path = f"{folder}/{{{name}}}"
        options = self._options(TEXT_READ_OPTIONS) | options
        return spark.readStream.load(path, self.format, schema, **options)

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        location = self._locate(df.sparkSession, table)
        if (location / COMMITS_FOLDER).exists():
            raise ValueError(
                f"{location.path} is a versioned table and cannot be appended to"
            )
        df.write.save(
            location.path, self.format, mode, **self._options(TEXT_WRITE_OPTIONS)
        )

    def _load(
        self, spark: SparkSession, location: Location, schema: StructType
    ) -> DataFrame:
        options = self._options(TEXT_READ_OPTIONS)
        return spark.read.load(location.path, self.format, schema, **options)

    def _beside(self, spark: SparkSession, table: str, folder: str) -> Location:
        parent, _, name = self.path(table).rstrip("/").rpartition("/")
        return Location(spark, f"{parent}/{folder}/{name}")

    def _current(self, spark: SparkSession, table: str) -> Location:
        """Locate the table, or its latest archived copy if a job was killed mid-swap."""
        location = self._locate(spark, table)
        if location.exists() or not self._beside(spark, table, "_incoming").names():
            return location
        return Location(spark, [location.path, *self.replaced_paths(spark, table)][-1])

    def _locate(self, spark: SparkSession, table: str) -> Location:
        suffixed = Location(spark, f"{self.path(table)}.{self.format}")
        return suffixed if suffixed.exists() else Location(spark, self.path(table))

    def _options(self, defaults: Mapping[str, dict[str, str]]) -> dict[str, str]:
        return {**defaults.get(self.format, {}), **self.options}


@dataclass(frozen=True)
class CatalogStore(Store):
    """A store backed by one database in the session's catalog."""

    database: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.options(**self.options).table(self._qualified(table))

    def read_stream(self, spark: SparkSession, table: str, **options: str) -> DataFrame:
        return spark.readStream.options(**self.options, **options).table(
            self._qualified(table)
        )

    def table(
        self, spark: SparkSession, table: str, partition_by: str | None = None
    ) -> CatalogTable:
        return CatalogTable(spark, self._qualified(table), partition_by)

    def replace(
        self, df: DataFrame, table: str, audit: Audit | None = None
    ) -> DataFrame:
        return self.table(df.sparkSession, table).replace(df, audit)

    def create_bucketed(
        self, df: DataFrame, table: str, key: str, num_buckets: int
    ) -> None:
        """Create a table bucketed and sorted by `key`, with one file per bucket."""
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(self._qualified(table), mode="errorifexists", **self.options)

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.saveAsTable(self._qualified(table), mode=mode, **self.options)

    def _qualified(self, table: str) -> str:
        return f"{self.database}.{self.stored_name(table)}"


@dataclass(frozen=True)
class ConnectorStore(Store):
    """A store backed by a Spark data source that takes the table name as an option.

    For JDBC: `ConnectorStore("jdbc", "bookings.", "dbtable", options={"url": ...})`.
    """

    format: str
    prefix: str = ""
    table_option: str = "table"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.format(self.format).options(**self._options(table)).load()

    def read_stream(self, spark: SparkSession, table: str, **options: str) -> DataFrame:
        reader = spark.readStream.format(self.format)
        return reader.options(**self._options(table), **options).load()

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.format(self.format).options(**self._options(table)).mode(mode).save()

    def _options(self, table: str) -> dict[str, str]:
        return {
            **self.options,
            self.table_option: self.prefix + self.stored_name(table),
        }


Target = Store | str | os.PathLike | None


def open_target(spark: SparkSession, target: Target) -> Store:
    """Resolve a job's output target to a store, defaulting to a new scratch folder."""
    if isinstance(target, Store):
        return target
    return FolderStore(
        scratch_folder(spark, "output").path if target is None else target
    )


def open_target_folder(spark: SparkSession, target: Target) -> FolderStore:
    """Resolve `target` to a FolderStore, for jobs that checkpoint alongside their tables."""
    store = open_target(spark, target)
    if not isinstance(store, FolderStore):
        raise TypeError(
            "this job keeps its progress in files, so its target must be a folder"
        )
    return store


def _swap(current: Location, staging: Location, aside: Location) -> None:
    current.move_to(aside)
    try:
        staging.move_to(current)
    except BaseException:
        aside.move_to(current)
        raise
