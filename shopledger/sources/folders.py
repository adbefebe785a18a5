"""File operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, includes files over a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


class HadoopPath:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def uri(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self._file_system.makeQualified(self._path).toString()

    def child_names(self) -> list[str]:
        """The sorted names in this folder; none if it does not exist."""
        if not self.exists():
            return []
        children = self._file_system.listStatus(self._path)
        return sorted(child.getPath().getName() for child in children)

    def touch(self) -> None:
        """Create an empty file and its parent folders, unless the file already exists."""
        self._file_system.createNewFile(self._path)

    def rename(self, new_name: str) -> None:
        """Rename this file within its parent folder."""
        target = self._jvm.org.apache.hadoop.fs.Path(self._path.getParent(), new_name)
        if not self._file_system.rename(self._path, target):
            raise OSError(f"Could not rename {self.uri()} to {new_name}.")


class ManagedFolder(HadoopPath):
    """A uniquely named folder created by this run. Only managed folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_when_application_ends(self) -> None:
        self._file_system.deleteOnExit(self._path)
