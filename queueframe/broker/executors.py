"""Task execution and file system helpers for tasks that hold broker connections."""

from __future__ import annotations

import re
import traceback
from collections.abc import Callable, Iterator

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.errors import PythonException
from pyspark.sql import SparkSession

from queueframe.storage.files import HadoopFileSystem
from queueframe.storage.workspace import is_local

# Declares that `file:` paths outside the shared folder resolve to the same files on every executor.
SHARED_DISK_SETTING = "spark.queueframe.sharedDisk"

# Matches Spark's error messages for a lost executor or a crashed Python worker.
_TASK_LOST_PATTERN = re.compile("ExecutorLostFailure|Python worker exited unexpectedly")


class TaskLost(Exception):
    """A task exhausted its retries because its executor or Python worker died on every attempt."""


def sum_over_tasks(
    spark: SparkSession, num_tasks: int, task_fn: Callable[[int], int]
) -> int:
    """Call `task_fn` in a separate Spark task for each index in `range(num_tasks)` and sum the results.

    Errors are raised on the driver after all tasks finish. Otherwise Spark would kill the other tasks with their
    connections open, and mask the error with a retry. A task whose executor is lost is still retried.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (task for batch in batches for task in batch["id"].to_pylist()):
            try:
                result, failure = task_fn(task), None
            except Exception:
                result, failure = 0, traceback.format_exc()
            yield pa.record_batch(
                {"result": [result], "failure": pa.array([failure], pa.string())}
            )

    results = spark.range(num_tasks, numPartitions=max(num_tasks, 1)).mapInArrow(
        run, "result bigint, failure string"
    )
    try:
        total, failure = results.selectExpr("sum(result)", "min(failure)").first()
    except Py4JJavaError as error:
        if _TASK_LOST_PATTERN.search(str(error)):
            raise TaskLost(
                "A task that held a connection was lost at every attempt"
            ) from error
        raise
    if failure:
        raise PythonException(failure)
    return total or 0


def require_shared_storage(spark: SparkSession, uri: str) -> None:
    """Raise `ValueError` if the fully qualified `uri` would resolve to each executor's local disk."""
    if (
        not uri.startswith("file:")
        or is_local(spark)
        or spark.conf.get(SHARED_DISK_SETTING, "").lower() == "true"
    ):
        return
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not (
        shared_dir
        and uri.startswith(
            f"{HadoopFileSystem(spark, shared_dir).qualified(shared_dir)}/"
        )
    ):
        raise ValueError(
            f"Each executor would write to its own disk; if all mount it, set {SHARED_DISK_SETTING}=true"
        )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop URI."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def exists(uri: str) -> bool:
    fs, path = resolve_filesystem(uri)
    return fs.get_file_info(path).type != FileType.NotFound


def mark(uri: str) -> None:
    """Create an empty marker directory. This is the executor-side equivalent of `HadoopFileSystem.mark`."""
    fs, path = resolve_filesystem(uri)
    fs.create_dir(path)
