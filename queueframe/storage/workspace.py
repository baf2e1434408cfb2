"""Helpers for working directories and intermediate results on storage shared by all executors."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Thread

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from queueframe.storage.files import HadoopFileSystem

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where all tasks share one process and local disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="queueframe-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_result_folder(
    spark: SparkSession,
    folder: str | None,
    label: str,
    inputs: Sequence[str],
    *settings: object,
) -> str:
    """Return a batch job's output directory: `folder` if given, otherwise a new scratch path.

    A rerun with the same input files and settings can resume in `folder`. Raises ValueError if they differ.
    """
    if folder is None:
        return new_scratch_path(spark, label)
    input_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(inputs))
    )
    (files_hash,) = input_files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    fingerprint = hashlib.sha256(
        repr((label, files_hash, settings)).encode()
    ).hexdigest()
    fs = HadoopFileSystem(spark, folder)
    if set(fs.names(f"{folder}/_made_from/*")) - {fingerprint}:
        raise ValueError(
            f"{folder} holds results of other input or settings; give the job a new folder"
        )
    fs.mark(f"{folder}/_made_from/{fingerprint}")
    return folder


def save_once(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> None:
    """Write a directory atomically using `write_fn`, unless `path` already exists."""
    fs = HadoopFileSystem(spark, path)
    if fs.exists(path):
        return
    parent, _, name = path.rpartition("/")
    staging_path = f"{parent}/_staging/{name}-{uuid.uuid4().hex}"
    try:
        write_fn(staging_path)
        if not fs.exists(path):
            fs.move(staging_path, path)
    finally:
        fs.discard(staging_path)


def materialize(rows: DataFrame, *partition_by: str, **options: int) -> DataFrame:
    """Write `rows` to a scratch table and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so a join broadcasts the table only if it is under the session's threshold.
    The table is deleted when the enclosing `scratch_scope` or the application ends.
    `partition_by` and `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    if scope := _scope.get():
        scope.callback(HadoopFileSystem(spark, path).discard, path)
    else:
        HadoopFileSystem(spark, path).discard_at_exit(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables this thread created within the block. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize_counted(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Return the materialized rows and the count matching a SQL condition, for convergence checks in loops."""
    materialized = materialize(rows)
    return materialized, materialized.filter(condition).count()


def get_or_set_conf(spark: SparkSession, key: str, default: str) -> str:
    """Return a session config value, setting it to `default` if unset.

    The setting is never restored, so concurrent threads see a consistent value.
    """
    if (current := spark.conf.get(key, None)) is not None:
        return current
    spark.conf.set(key, default)
    return default


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse by multiple writes and unpersist on exit. Lost blocks are recomputed."""
    # Without this, AQE cannot coalesce the cached partitions and each write produces many small files.
    get_or_set_conf(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    )
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently. Wait for all, then return their results or raise the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_in_background(action: Callable[[], object]) -> Future:
    """Run an action in a daemon thread that neither blocks shutdown nor is cancelled with the caller's Spark jobs."""
    future = Future()

    def run() -> None:
        try:
            future.set_result(action())
        except BaseException as exc:
            future.set_exception(exc)

    Thread(target=run, daemon=True).start()
    return future


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")
