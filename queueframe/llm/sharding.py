"""Split a corpus into contiguous shards of roughly equal byte size.

Row keys and sizes are range-partitioned and sorted without the text. A distributed prefix sum then gives each
row its global byte offset, with no task reading more than one partition. Shard boundaries fall at equal byte
intervals, and each shard is split into task-sized ranges. The text is shuffled only once, at the end: each row
looks up its range and is numbered within it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queueframe.llm.corpus import literal_table
from queueframe.storage.workspace import materialize, materialize_counted

# Bytes per record for metadata such as its id and length.
RECORD_OVERHEAD = 16
MAX_SHARDS = 1_000_000
RANGE_BYTES = 64 << 20

# The range size grows to cap the range count at this value plus one per shard. Each range's first key is broadcast.
_MAX_RANGES = 500_000
_KEYS_PER_TASK = 2_000_000
_FAN_OUT = 16
# `monotonically_increasing_id` stores the row number in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus `RECORD_OVERHEAD`."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame,
    shards: int,
    size: Column | None = None,
    order: Sequence[Column] | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Add `size`, `shard` (zero-based) and `slot` (consecutive from 0), replacing columns of the same name.

    `size` must be positive and defaults to `record_size`. Shards and slots follow `order`, which defaults to `doc_id`
    (nulls first), then a hash of the text. Tied rows get adjacent slots and may span shards.
    Each row goes to the shard containing its middle byte, so a shard's size differs from the mean by at most the
    size of the largest row. Some shards stay empty if there are too few rows or a row exceeds the mean shard size.
    Empty input returns no rows.

    `df` is read twice and must return the same rows both times, in any order. Each output partition holds rows from
    one shard, totalling at most about `range_bytes`. That setting does not affect the output values.
    """
    if not 0 < shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    size = (record_size() if size is None else size).cast("bigint")
    sort_cols = (
        column.alias(f"by_{i}")
        for i, column in enumerate(order or (F.col("doc_id"), F.xxhash64("text")))
    )
    keyed_df = df.select(
        F.struct(*sort_cols, size.alias("size")).alias("key"),
        F.struct("*").alias("row"),
    )
    ranges_df, n_tied_boundaries = materialize_counted(
        _compute_ranges(keyed_df, shards, range_bytes), "starts_among_ties"
    )
    if n_tied_boundaries:
        # Duplicate keys that span a boundary make the range lookup ambiguous, so add and materialize a tiebreaker.
        keyed_df = materialize(
            keyed_df.withColumn(
                "key", F.col("key").withField("tie", F.monotonically_increasing_id())
            )
        )
        ranges_df = materialize(_compute_ranges(keyed_df, shards, range_bytes))

    n_ranges = max(ranges_df.count(), 1)
    ranked_df = (
        _with_range(keyed_df, ranges_df, n_ranges)
        .repartitionById(n_ranges, "range")
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
        )
        .join(F.broadcast(ranges_df.select("range", "shard", "first_slot")), "range")
    )
    data_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("size", "shard", "slot")
    ]
    return ranked_df.select(
        *data_cols,
        "key.size",
        "shard",
        (F.col("first_slot") + F.col("place")).alias("slot"),
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write `assign_shards` output to a new directory as Parquet, partitioned by `shard` with files in slot order.

    The input is already partitioned by range, so no shuffle is needed and large shards are written in parallel.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _prefix_sums(keyed_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each `key` with its `offset` (the exclusive prefix sum of sizes), and the total size."""
    spark = keyed_df.sparkSession
    # Materialize first because range partitioning reads its input twice. The tiebreaker lets equal keys span partitions.
    keys_df, n_keys = materialize_counted(
        keyed_df.select("key", F.monotonically_increasing_id().alias("tie"))
    )
    n_partitions = max(n_keys // _KEYS_PER_TASK, spark.sparkContext.defaultParallelism)
    sorted_df = keys_df.repartitionByRange(
        n_partitions, "key", "tie"
    ).sortWithinPartitions("key", "tie")
    indexed_df = materialize(
        sorted_df.select("key", F.monotonically_increasing_id().alias("place"))
    )
    indexed_df = indexed_df.withColumn(
        "part", F.shiftright("place", _ROW_BITS).cast("int")
    )

    partition_sizes = sorted(
        indexed_df.groupBy("part").agg(F.sum("key.size")).collect()
    )
    starts = [0, *accumulate(size for _, size in partition_sizes)]
    offsets = (
        {"part": part, "start": start}
        for (part, _), start in zip(partition_sizes, starts, strict=False)
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("start") + F.sum("key.size").over(running_window) - F.col("key.size")
    joined_df = indexed_df.join(
        F.broadcast(literal_table(spark, offsets, "part int, start bigint")), "part"
    )
    return (
        joined_df.repartitionById(n_partitions, "part").select(
            "key", offset.alias("offset")
        ),
        starts[-1],
    )


def _compute_ranges(keyed_df: DataFrame, shards: int, range_bytes: int) -> DataFrame:
    """Return one row per zero-based `range` with its `shard`, `first` key, `first_slot` and `starts_among_ties` flag."""
    offsets_df, total_bytes = _prefix_sums(keyed_df)
    shard_expr = f"int((2 * CAST(offset AS decimal(20)) + key.size) * {shards} DIV {2 * max(total_bytes, 1)}) AS shard"
    block_expr = (
        f"offset DIV {max(range_bytes, total_bytes // _MAX_RANGES + 1)} AS block"
    )
    range_aggs = (
        F.min("key").alias("first"),
        F.max("key").alias("last"),
        F.count("*").alias("length"),
    )
    range_window = Window.orderBy("shard", "block")
    ranges_df = (
        offsets_df.selectExpr("key", shard_expr, block_expr)
        .groupBy("shard", "block")
        .agg(*range_aggs)
    )
    return ranges_df.select(
        (F.row_number().over(range_window) - 1).alias("range"),
        "shard",
        "first",
        (
            F.sum("length").over(Window.partitionBy("shard").orderBy("block"))
            - F.col("length")
        ).alias("first_slot"),
        (F.lag("last").over(range_window) == F.col("first")).alias("starts_among_ties"),
    )


def _with_range(
    keyed_df: DataFrame, ranges_df: DataFrame, n_ranges: int, step: int = 1
) -> DataFrame:
    """Add `range`: the largest range id divisible by `step` whose first key is at most the row's key.

    Traverses a search tree with one join per level, which keeps comparisons per row low even with many ranges.
    """
    parent_step = step * _FAN_OUT
    first_keys = F.collect_list("first").alias("firsts")
    boundaries_df = ranges_df.filter(F.col("range") % step == 0)
    if parent_step >= n_ranges:
        candidates_df = keyed_df.withColumns(
            {"range": F.lit(0), "firsts": boundaries_df.agg(first_keys).scalar()}
        )
    else:
        nodes_df = boundaries_df.groupBy(
            (F.col("range") - F.col("range") % parent_step).alias("range")
        ).agg(first_keys)
        candidates_df = _with_range(keyed_df, ranges_df, n_ranges, parent_step).join(
            F.broadcast(nodes_df), "range"
        )
    child_index = (
        F.size(F.filter("firsts", lambda first_key: first_key <= F.col("key"))) - 1
    )
    return candidates_df.select(
        "key", "row", (F.col("range") + step * child_index).alias("range")
    )
