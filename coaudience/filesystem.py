"""Directory operations for any file system Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.path = str(path).rstrip("/")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, relative_path: str) -> str:
        return f"{self.path}/{relative_path}"

    def _resolve(self, relative_path: str):
        return self._hadoop_path(self / relative_path)

    def uri(self) -> str:
        """Return the fully qualified URI, which identifies the same directory on every machine."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._resolve(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of all files in a subdirectory."""
        return self._fs.getContentSummary(self._resolve(relative_path)).getLength()

    def touch(self, relative_path: str) -> None:
        """Create an empty file and its parents; fails if the file exists."""
        self._fs.create(self._resolve(relative_path), False).close()

    def make(self, relative_path: str) -> None:
        """Create a subdirectory and its parents."""
        self._fs.mkdirs(self._resolve(relative_path))

    def _new_subfolder(self) -> str:
        name = f"coaudience-{uuid.uuid4().hex}"
        self.make(name)
        return name

    def new_until_exit(self) -> str:
        """Return the full path of a new temporary subdirectory, deleted on application exit."""
        name = self._new_subfolder()
        self._fs.deleteOnExit(self._resolve(name))
        return self / name

    @contextmanager
    def new_for_block(self) -> Iterator[str]:
        """Yield the full path of a new temporary subdirectory, deleted when the context exits."""
        name = self._new_subfolder()
        try:
            yield self / name
        finally:
            self._fs.delete(self._resolve(name), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or subdirectory."""
        if not self._fs.rename(self._resolve(source), self._resolve(target)):
            raise OSError(f"cannot move {self / source} to {self / target}")
