"""Path utilities for any file system that Spark is configured to access."""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.uri}/{child}")

    def __str__(self) -> str:
        return self.uri

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this directory."""
        statuses = self._fs.globStatus(
            StoragePath(self._spark, f"{escape_glob(self.uri)}/{pattern}")._path
        )
        return sorted(
            status.getPath().toString()[len(self.uri) + 1 :]
            for status in statuses or ()
        )

    def signature(self) -> str:
        """Return a fingerprint for change detection: URI, file count, size and modification time."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return (
            f"{self.uri}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"could not create {self.uri}")

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not exist yet, and mark it for deletion on Spark shutdown."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def delete_folder(self) -> None:
        """Delete this directory recursively. Use only on directories that this application created."""
        self._fs.delete(self._path, True)


def resolve_arrow_location(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``StoragePath`` URI to a PyArrow file system and path for use in Python tasks."""
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        {"file": "", "s3a": "s3:"}.get(scheme, f"{scheme}:") + location
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
