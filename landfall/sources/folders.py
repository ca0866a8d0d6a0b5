"""Folder listing and small-file utilities for any file system accessible to Spark."""

import os
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. Exposes no delete operations."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.path = os.fspath(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def contains(self, name: str) -> bool:
        return self._files.exists(self._to_path(self.child(name)))

    def modified(self) -> int:
        """Return the folder's modification time in epoch milliseconds, or 0 if unavailable."""
        return self._files.getFileStatus(self._to_path(self.path)).getModificationTime()

    def matching(self, pattern: str, start_after: str = "") -> list[str]:
        """Return the sorted relative paths that match a glob and sort after ``start_after``."""
        depth = pattern.count("/") + 1
        names = []
        for status in reversed(
            self._files.globStatus(self._to_path(self.child(pattern))) or []
        ):
            name = "/".join(status.getPath().toString().split("/")[-depth:])
            if name <= start_after:
                break
            names.append(name)
        return names[::-1]

    def file_sizes(self, name: str) -> Iterator[int]:
        """Yield the size of a file, or of each file under a folder. Files are listed lazily."""
        files = self._files.listFiles(self._to_path(self.child(name)), True)
        while files.hasNext():
            yield files.next().getLen()

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._files.getContentSummary(
            self._to_path(self.child(name))
        ).getLength()

    def row_groups(self, name: str) -> int | None:
        """Return the number of row groups in a Parquet file, or None for a folder."""
        path = self._to_path(self.child(name))
        if self._files.isDirectory(path):
            return None
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return reader.readFooter(self._files.getConf(), path).getBlocks().size()

    def make_folder(self, name: str) -> None:
        self._files.mkdirs(self._to_path(self.child(name)))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._to_path(self.child(name)), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
