"""Directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from sensorlake.functions.clock import utc_now
from sensorlake.runtime import new_scratch_path

TIMESTAMPED_NAME_PATTERN = re.compile(r"[0-9]{20}-[0-9a-f]{12}")


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modifies the same directory. No data is lost, and the job is safe to retry."""


def make_timestamped_name(suffix: str | None = None) -> str:
    """Return a chronologically sortable directory name: the UTC timestamp plus `suffix` (random by default)."""
    return f"{utc_now():%Y%m%d%H%M%S%f}-{suffix or uuid.uuid4().hex[:12]}"


class Folder:
    """A path accessed through the Hadoop FileSystem API. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child._path = self._path_type(self._path, name)
        return child

    @property
    def uri(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def has(self, name: str) -> bool:
        return (self / name).exists()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names. Like Spark, skip names that start with a dot or an underscore."""
        if not self.exists():
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        # Join the paths in the JVM to fetch the listing in one Py4J call instead of several per entry.
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith((".", "_"))
        )

    def uris(self) -> list[str]:
        return [(self / name).uri for name in self.names()]

    def make(self) -> None:
        if not self.exists():
            self._system.mkdirs(self._path)

    def move_to(self, target: Folder) -> None:
        """Rename the file or directory. Never overwrites an existing target."""
        if not self._system.exists(target._path.getParent()):
            self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise ConcurrentWriteError(f"{self.uri} could not become {target.uri}.")

    def read_text(self, name: str) -> str:
        stream = self._system.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(
        self, name: str, text: str, modified_ms: int | None = None
    ) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if modified_ms is not None:
            self._system.setTimes(temp_file._path, modified_ms, -1)
        temp_file.move_to(self / name)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the URI of a new scratch directory and delete the directory on exit."""
    folder = Folder(spark, new_scratch_path(spark, purpose))
    try:
        yield folder.uri
    finally:
        folder._system.delete(folder._path, True)
