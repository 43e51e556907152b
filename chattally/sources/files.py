"""File system operations missing from the DataFrame API, for any storage Spark supports."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder on HDFS, an object store or the local disk."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for callers that treat a path with no scheme as local."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_local(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    def create(self) -> Folder:
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create {self.path}")
        return self

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``; empty if the folder is missing."""
        if not self.exists():
            return []
        # Fetch all paths as one string to avoid three JVM calls per path.
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_iter = self._java(
            "org.apache.commons.collections4.IteratorUtils"
        ).getIterator(paths)
        listing = self._java("org.apache.commons.lang3.StringUtils").join(
            path_iter, "\0\0"
        )
        names = (path.rpartition("/")[2] for path in listing.split("\0\0") if path)
        return sorted(name for name in names if name.startswith(prefix))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def write_bytes(self, content: bytes) -> None:
        """Write a small new file at the path."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Rename the folder, making all of its files visible at ``target`` at once."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Only use on folders the caller created in this run."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the Spark application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
