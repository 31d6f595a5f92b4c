"""File operations missing from the DataFrame API, for any file system that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching locations."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or ()
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._system.createNewFile(self._path)


class OwnedFolder(SharedPath):
    """A new, uniquely named folder. Only these folders can be deleted, and only by the run that created them."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self.location = self._system.makeQualified(self._path).toString()

    def fill(self, df: DataFrame) -> None:
        """Write ``df`` to this folder as Parquet, adding a ``_SUCCESS`` marker once the write is complete."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("append").parquet(self.location)

    def remove(self) -> None:
        # Delete the marker first so that a partially deleted folder is never treated as complete.
        self._system.delete(self._path.suffix("/_SUCCESS"), False)
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the folders in ``parent`` that have a ``_SUCCESS`` marker, sorted by name."""
    markers = SharedPath(spark, f"{parent}/*/_SUCCESS").matches()
    return sorted(marker.removesuffix("/_SUCCESS") for marker in markers)
