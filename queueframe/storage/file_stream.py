"""Read Parquet files as a replayable stream of bounded micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queueframe.storage.files import HadoopFileSystem

# The default micro-batch size scales with the cluster, so a large backlog takes few batches.
BATCH_BYTES_PER_CORE = 256 * 2**20
MIN_BATCH_BYTES = 4 * 2**30

# By default, Spark skips files with timestamps more than a week older than the newest file it has read.
_MAX_FILE_AGE = "36500d"


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files: int | None = None,
    max_bytes: int | None = None,
    nested: bool = False,
) -> DataFrame:
    """Stream a Parquet file, folder or glob. `nested` enables recursive lookup, which disables partition discovery."""
    if max_files and max_bytes:
        raise ValueError("Bound a micro-batch by files or by bytes, not by both")
    limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": max_bytes or _batch_bytes(spark)}
    )
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source rejects a plain file path, but accepts a glob that matches only that file.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    reader = spark.readStream.schema(schema).options(
        maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=nested, **limit
    )
    return reader.parquet(path)


def fits_one_batch(
    spark: SparkSession,
    path: str,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> bool:
    """Return whether `stream_files` would read a file or folder in a single micro-batch."""
    n_files, n_bytes = HadoopFileSystem(spark, path).usage(path)
    return (
        n_files <= max_files
        if max_files
        else n_files <= 1 or n_bytes <= (max_bytes or _batch_bytes(spark))
    )


def _batch_bytes(spark: SparkSession) -> int:
    return max(
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism, MIN_BATCH_BYTES
    )
