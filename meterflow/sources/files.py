"""List directories and read or write small text files on Spark's configured file system. Nothing is ever deleted."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._as_path(self.path)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._system.isDirectory(self._root)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with the given name."""
        return self._system.exists(self._as_path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._as_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._as_path(self._root, f".{uuid4().hex}.draft")
        target_path = self._as_path(self._root, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")
