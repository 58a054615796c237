"""Lightweight file operations for HDFS, object stores and the local file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved through the session's Hadoop configuration, as Spark's readers do."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def modification_times(self) -> dict[str, float]:
        """Return the modification time of each entry in a small directory.

        Times are epoch seconds according to the storage system's clock.
        """
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._fs.listStatus(self._path)
        }

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._fs.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, destination: HadoopPath) -> None:
        """Rename this path to ``destination``, which must not already exist."""
        if destination.exists():
            raise FileExistsError(str(destination))
        if not self._fs.rename(self._path, destination._path):
            raise OSError(f"Could not move {self} to {destination}")


class OwnedPath(HadoopPath):
    """A uniquely named path under ``parent``; the only path type that supports deletion."""

    def __init__(self, parent: HadoopPath, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent._spark, f"{parent}/{self.name}")

    def discard(self) -> None:
        """Recursively delete this path."""
        self._fs.delete(self._path, True)
