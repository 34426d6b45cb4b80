"""Access to small metadata files on any file system that Spark is configured for."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_NON_HIDDEN_GLOB = "[!._]*"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's schemes and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._root)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this exact name."""
        return self._files.exists(self._child(name))

    def count(self, pattern: str = _NON_HIDDEN_GLOB) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._list(pattern))

    def names(self, pattern: str = _NON_HIDDEN_GLOB) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._list(pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None, without transferring the listing to Python."""
        if not (statuses := self._list(pattern)):
            return None
        scala_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(statuses)
        java_collection = getattr(
            self._jvm, "scala.jdk.javaapi.CollectionConverters"
        ).asJavaCollection(scala_seq)
        return (
            getattr(self._jvm, "java.util.Collections")
            .max(java_collection)
            .getPath()
            .getName()
        )

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str = "") -> None:
        """Create a file by writing a hidden temp file and renaming it, so readers never see a partial write."""
        temp_name = f".{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, raising ``FileExistsError`` if the target already exists."""
        if self.holds(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not write {self.path}/{new_name}")

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def _list(self, pattern: str) -> list[JavaObject]:
        if not self.exists():
            return []
        return self._files.listStatus(
            self._root, getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        )


class TemporaryFolder(Folder):
    """A new, randomly named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
