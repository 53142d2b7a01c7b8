"""File and folder operations missing from the DataFrame API, on any file system Spark can use."""

import os
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way in every process."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def is_local_file(self) -> bool:
        """Return whether this is a local file that Python can open by the same path."""
        return os.path.isfile(self.path) and self._fs.getScheme() == "file"

    def is_empty(self) -> bool:
        return not self._fs.listStatusIterator(self._path).hasNext()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a text file in this folder by writing and renaming a temporary file."""
        temp_file = self / f"_draft-{uuid4().hex}"
        target_file = self / name
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target_file.exists() or not self._fs.rename(
            temp_file._path, target_file._path
        ):
            raise FileExistsError(
                f"{target_file.path} was written by another job meanwhile"
            )

    def move_to(self, destination: "Location") -> None:
        """Move this folder to `destination`, which must not already exist."""
        self._fs.mkdirs(destination._path.getParent())
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise FileExistsError(
                f"{destination.path} was written by another job meanwhile"
            )


class NewFolder(Location):
    """A uniquely named folder. This is the only kind of location that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)
