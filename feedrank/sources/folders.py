"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Folder:
    """A folder on HDFS, an object store or a shared mount.

    Writers add a completion marker as their last step, and readers skip folders without one. This
    hides partial output without relying on an atomic rename, which object stores lack.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Yield the path, size and modification time of every file at or below this path."""
        file_system, path = self._hadoop()
        statuses = file_system.listFiles(path, True)
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()

    def first_bytes(self, num_bytes: int) -> bytes:
        """Read up to `num_bytes` from the start of the file at this path."""
        file_system, path = self._hadoop()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def write_file(self, name: str, content: bytes) -> None:
        file_system, path = (self / name)._hadoop()
        with closing(file_system.create(path)) as stream:
            stream.write(content)

    def mark_complete(self) -> None:
        self.write_file(_COMPLETE_MARKER, b"")

    def is_complete(self) -> bool:
        return (self / _COMPLETE_MARKER).exists()

    def create_temporary(self) -> None:
        """Create this folder, which must not exist yet, and register it for deletion on application exit."""
        file_system, path = self._hadoop()
        if file_system.exists(path):
            raise FileExistsError(self.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
