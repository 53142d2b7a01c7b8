"""Versioned Parquet tables with atomic full-table and partition overwrites.

Spark's overwrite mode deletes the target before writing, so an interrupted job loses the table.
Here each write goes to a new folder, and a small commit file then records the current folders:

    flights/_versions/version=v1-3fa9c2d1/part-*.parquet
    flights/_versions/version=v2-81b07e44/part-*.parquet
    flights/_commits/0000000002.json

Standard readers skip underscore-prefixed folders, so they cannot accidentally union versions.
Old versions are never deleted. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aeromart.sources.filesystem import Location

PartitionValue = date | int | None

COMMITS_FOLDER = "_commits"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
UNPARTITIONED = ""


@dataclass(frozen=True)
class Commit:
    """A table snapshot: the version folder of each partition, plus job metadata in `notes`."""

    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionedTable:
    """A table with atomic overwrites, optionally partitioned by one date or integer column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._versions = f"{path}/_versions"
        self._commits = Location(spark, f"{path}/{COMMITS_FOLDER}")

    def exists(self) -> bool:
        return self._latest().number > 0

    def notes(self) -> dict:
        """Return the job metadata committed with the data, such as processing progress."""
        return self._latest().notes

    def partitions(self) -> list[str | None]:
        """Return the values of non-empty partitions as strings (None for the null partition)."""
        values = [name.partition("=")[2] for name in self._latest().folders]
        return [None if value == NULL_PARTITION else value for value in values]

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the current snapshot, or only some `partitions`. Later writes do not affect it."""
        commit = self._latest()
        if not commit.number:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        partition_names = (
            commit.folders
            if partitions is None
            else _format_partition_names(commit.partition_by, partitions)
        )
        return self._scan(commit, partition_names)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(Commit(1, schema.jsonValue(), self.partition_by))

    def replace(
        self,
        df: DataFrame,
        notes: dict | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the whole table with `df` and return the stored data.

        `audit` runs on the written data before it is published and can reject it by raising.
        """
        commit_number = self._latest().number + 1
        folders = self._write(df, commit_number)
        commit = Commit(
            commit_number,
            df.schema.jsonValue(),
            self.partition_by,
            folders,
            notes or {},
        )
        written_df = self._scan(commit, folders)
        if audit:
            audit(written_df)
        self._publish(commit)
        return written_df

    def replace_partitions(
        self,
        df: DataFrame,
        clear: Iterable[PartitionValue] = (),
        notes: dict | None = None,
    ) -> None:
        """Drop the partitions in `clear` and overwrite those in `df`, leaving the rest unchanged.

        `notes` is merged into the existing metadata in the same commit to keep it consistent with
        the data.
        """
        previous = self._latest()
        if not self.partition_by or (
            previous.number and previous.partition_by != self.partition_by
        ):
            raise ValueError(
                f"{self.path} is not split by {self.partition_by or 'any column'}"
            )
        commit_number = previous.number + 1
        cleared = _format_partition_names(self.partition_by, clear)
        folders = {
            name: folder
            for name, folder in previous.folders.items()
            if name not in cleared
        }
        folders |= self._write(df, commit_number)
        notes = previous.notes | (notes or {})
        self._publish(
            Commit(
                commit_number, df.schema.jsonValue(), self.partition_by, folders, notes
            )
        )

    def current_paths(self) -> list[str]:
        """Return the current snapshot's data folders, for tools that read Parquet directly."""
        commit = self._latest()
        return self._paths(commit, commit.folders)

    def superseded_paths(self) -> list[str]:
        """Return the folders superseded by later writes, for a retention job to delete.

        In-progress writes are excluded, but a query started earlier may still read these folders.
        """
        commit = self._latest()
        versions_root = Location(self.spark, self._versions)
        versions = [
            name
            for name in versions_root.names()
            if 0 < _parse_commit_number(name) <= commit.number
        ]
        superseded = []
        for version in versions:
            if version not in commit.folders.values():
                superseded.append(f"{versions_root.path}/{version}")
            elif commit.partition_by:
                partition_names = _list_partition_names(
                    versions_root / version, commit.partition_by
                )
                replaced = [
                    name
                    for name in partition_names
                    if commit.folders.get(name) != version
                ]
                superseded += [
                    f"{versions_root.path}/{version}/{name}" for name in replaced
                ]
        return superseded

    def _latest(self) -> Commit:
        """Find the latest commit by exponential search.

        Commit numbers are contiguous, so there is no need to list every commit file.
        """
        low, high = 0, 1
        while (self._commits / _commit_file_name(high)).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if (self._commits / _commit_file_name(mid)).exists():
                low = mid
            else:
                high = mid
        if not low:
            return Commit()
        return Commit(
            **json.loads((self._commits / _commit_file_name(low)).read_text())
        )

    def _write(self, df: DataFrame, commit_number: int) -> dict[str, str]:
        version = f"version=v{commit_number}-{uuid4().hex[:8]}"
        folder = f"{self._versions}/{version}"
        df.write.parquet(folder, partitionBy=self.partition_by)
        if not self.partition_by:
            return {UNPARTITIONED: version}
        partition_names = _list_partition_names(
            Location(self.spark, folder), self.partition_by
        )
        return dict.fromkeys(partition_names, version)

    def _publish(self, commit: Commit) -> None:
        self._commits.add_text(
            _commit_file_name(commit.number), json.dumps(asdict(commit))
        )

    def _paths(self, commit: Commit, partition_names: Iterable[str]) -> list[str]:
        existing = sorted(commit.folders.keys() & set(partition_names))
        return [
            f"{self._versions}/{commit.folders[name]}/{name}".rstrip("/")
            for name in existing
        ]

    def _scan(self, commit: Commit, partition_names: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        reader = self.spark.read.schema(schema)
        paths = self._paths(commit, partition_names)
        if not paths or not commit.partition_by:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self._versions)
            .parquet(*paths)
            .select(schema.names)
        )


def _commit_file_name(commit_number: int) -> str:
    return f"{commit_number:010d}.json"


def _parse_commit_number(folder: str) -> int:
    """Return the commit number in a version folder name, or 0 if the name does not match."""
    match = re.fullmatch(r"version=v(\d+)-\w+", folder)
    return int(match[1]) if match else 0


def _list_partition_names(version_folder: Location, column: str) -> list[str]:
    return [name for name in version_folder.names() if name.startswith(f"{column}=")]


def _format_partition_names(column: str, values: Iterable[PartitionValue]) -> set[str]:
    """Return the Hive-style folder names that Spark uses for these partition values."""
    return {
        f"{column}={NULL_PARTITION if value is None else value}" for value in values
    }
