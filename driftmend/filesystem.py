"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that the session can access: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._path_class(path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the relative path ``name``."""
        return self._file_system.exists(self._child(name))

    def names(self) -> Iterator[str]:
        """Yield the names of entries visible to Spark, or nothing if the folder does not exist."""
        if self._file_system.exists(self._hadoop_path):
            for entry in self._file_system.listStatus(self._hadoop_path):
                name = entry.getPath().getName()
                if not name.startswith(("_", ".")):
                    yield name

    def require_only(self, pattern: str) -> None:
        """Raise unless all visible entries match the glob, to avoid overwriting the wrong folder."""
        if self._file_system.exists(self._hadoop_path):
            allowed_entries = self._file_system.globStatus(
                self._child(f"{{{pattern},_*,.*}}")
            )
            if len(self._file_system.listStatus(self._hadoop_path)) > len(
                allowed_entries
            ):
                raise ValueError(f"{self.path} holds other entries than {pattern}")

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._file_system.create(self._child(name)).close()

    def _child(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")


class ManagedFolder(Folder):
    """A newly created, uniquely named folder. The library only ever deletes folders of this type."""

    def __init__(self, parent: Folder) -> None:
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        """Recursively delete the folder and everything this run wrote to it."""
        self._file_system.delete(self._hadoop_path, True)

    def unmark(self, name: str) -> None:
        """Delete a marker file that this run created."""
        self._file_system.delete(self._child(name), False)
