"""File system operations used by tables, for any file system that Spark can access."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system containing `root`. Handles paths and markers, never row data."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        context = spark.sparkContext
        self._jvm = context._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(context._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with the scheme and authority that executors need."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return all matching paths, fetched from the JVM in a single call."""
        statuses = self._fs.globStatus(self._path(pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
        )

    def names(self, pattern: str) -> list[str]:
        """Return the basename of each matching path."""
        return [path.rpartition("/")[2] for path in self.glob(pattern)]

    def usage(self, path: str) -> tuple[int, int]:
        """Return the file count and total size in bytes at or below a path."""
        summary = self._fs.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def stamp(self, path: str, epoch_seconds: float) -> None:
        """Create a marker if needed and set its modification time to `epoch_seconds`."""
        self.mark(path)
        self._fs.setTimes(self._path(path), int(1000 * epoch_seconds), -1)

    def stamp_of(self, path: str) -> float:
        return self._fs.getFileStatus(self._path(path)).getModificationTime() / 1000

    def mark(self, path: str) -> None:
        """Create an empty marker. Markers are folders because creating one is atomic and idempotent."""
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a folder to a path that does not exist yet."""
        target_path = self._path(target)
        scheme, _, local_path = (
            self._fs.makeQualified(target_path).toString().partition(":")
        )
        if scheme == "file" and not local_path.startswith("//"):
            # Without its native library, Hadoop spawns a `chmod` process for each local folder it creates.
            os.makedirs(os.path.dirname(local_path), exist_ok=True)
        else:
            self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._path(source), target_path
        ):
            raise OSError(f"Could not move {source} to {target}")

    def discard(self, temp_folder: str) -> None:
        """Recursively delete a temporary folder created by the caller."""
        self._fs.delete(self._path(temp_folder), True)

    def discard_at_exit(self, temp_folder: str) -> None:
        """Schedule a temporary folder created by the caller for deletion when the application exits."""
        self._fs.deleteOnExit(self._path(temp_folder))
