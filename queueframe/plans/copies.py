"""Multiset operations that use row counts so that heavily duplicated rows do not skew a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 10_000


def repeat_rows(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Repeat each row the number of times given in `count_column`, and drop that column.

    Counts are split into chunks, which are repartitioned across the cluster before being exploded.
    """
    columns = [column for column in df.columns if column != count_column]
    chunk_starts = F.expr(
        f"explode(sequence(0L, {count_column} - 1, {COPIES_PER_CHUNK}L))"
    ).alias("_start")
    chunks = df.filter(F.col(count_column) > 0).select("*", chunk_starts)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = chunks.repartition(num_partitions, F.xxhash64(*columns, "_start"))
    copy_index = F.expr(
        f"explode(sequence(1L, least({count_column} - _start, {COPIES_PER_CHUNK}L)))"
    )
    return repartitioned.select(*columns, copy_index).select(columns)


def missing_rows(wanted: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the multiset difference of `wanted` minus `existing`, like `EXCEPT ALL`."""
    signed = wanted.withColumn("_sign", F.lit(1)).unionByName(
        existing.withColumn("_sign", F.lit(-1))
    )
    return repeat_rows(
        signed.groupBy(wanted.columns).agg(F.sum("_sign").alias("_copies")), "_copies"
    )
