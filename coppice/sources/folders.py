"""Directory operations on any file system Spark can access, such as HDFS, an object store or a local disk."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """Wraps a path with Hadoop FileSystem operations that PySpark does not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, so that it is unambiguous outside Hadoop."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def create(self) -> Folder:
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        return self

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self, pattern: str) -> list[str]:
        """Return the base name of each path under this directory that matches the glob pattern."""
        file_system, path = (self / pattern)._resolve()
        return [
            status.getPath().getName() for status in file_system.globStatus(path) or ()
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def move_to(self, destination: Folder) -> None:
        """Rename the directory. If `destination` already exists, its contents are not overwritten."""
        file_system, path = self._resolve()
        file_system.rename(path, destination._resolve()[1])

    def write_note(self, name: str, text: str) -> None:
        file_system, path = (self / name)._resolve()
        with closing(file_system.create(path)) as file:
            file.write(text.encode())

    def read_note(self, name: str) -> str:
        file_system, path = (self / name)._resolve()
        with closing(file_system.open(path)) as file:
            return file.readAllBytes().decode()

    def discard(self) -> None:
        """Recursively delete a directory created by this application."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def discard_at_exit(self) -> Folder:
        """Mark a scratch directory created by this application for deletion on exit."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)
        return self

    def _resolve(self):
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path
