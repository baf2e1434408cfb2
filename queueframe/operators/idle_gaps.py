"""Sessionize messages into receiver micro-batches, closing a batch when an idle gap exceeds the read interval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.functions.times import MICROS_PER_MS
from queueframe.messages import content_bytes, select_message_metadata
from queueframe.options import READ_INTERVAL_MS
from queueframe.plans.bursts import (
    assign_burst_ids,
    sum_spans,
    tick,
    aggregate_tick_spans,
)
from queueframe.sources.tables import read_table
from queueframe.storage.workspace import materialize


def assign_batches(
    messages: DataFrame, read_interval_ms: int = READ_INTERVAL_MS
) -> DataFrame:
    """Return each message's `batch_id` (zero-based per destination) and `batch_size`.

    Duplicates do not affect idle gaps, so batches are derived from raw arrival times and only ticks are materialized.
    """
    spans = materialize(
        aggregate_tick_spans(
            messages.withColumn("content_bytes", F.lit(0)), read_interval_ms
        )
    )
    ticks = materialize(
        assign_burst_ids(spans, read_interval_ms).selectExpr(
            "queue", "tick", "burst AS batch_id"
        )
    )
    # Both uses of `arrivals` reuse the same deduplication shuffle.
    arrivals = select_message_metadata(messages, "queue", "enqueued_at").select(
        "message_id", "queue", tick(read_interval_ms)
    )
    tick_counts = (
        arrivals.groupBy("queue", "tick").count().join(ticks, ["queue", "tick"])
    )
    batch_sizes = tick_counts.groupBy("queue", "batch_id").agg(
        F.sum("count").alias("batch_size")
    )
    assignments = arrivals.join(
        ticks.join(batch_sizes, ["queue", "batch_id"]), ["queue", "tick"]
    )
    return assignments.select("message_id", "queue", "batch_id", "batch_size")


def compare_timeouts(messages: DataFrame, timeouts_ms: Sequence[int]) -> DataFrame:
    """Return the batch count and the maximum batch size, bytes and duration per destination and timeout.

    All timeouts share ticks sized to the shortest one, so the messages are scanned only once.
    """
    tick_width_ms = min(timeouts_ms)
    spans = materialize(
        aggregate_tick_spans(
            select_message_metadata(messages, "queue", "enqueued_at", content_bytes()),
            tick_width_ms,
        )
    )
    spans_by_timeout = spans.withColumn(
        "timeout_ms", F.explode(F.lit(sorted(set(timeouts_ms))))
    )
    group_keys = ["queue", "timeout_ms"]
    batches = sum_spans(
        assign_burst_ids(
            spans_by_timeout, tick_width_ms, F.col("timeout_ms"), group_keys
        ),
        *group_keys,
        "burst",
    )
    return batches.groupBy(group_keys).agg(
        F.expr("count(*) AS batches"),
        F.expr("max(messages) AS max_messages"),
        F.expr("max(content_bytes) AS max_bytes"),
        F.expr(f"max(last_us - first_us) div {MICROS_PER_MS} AS max_span_ms"),
    )


def idle_gap_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every message to a batch using the default read interval."""
    return assign_batches(read_table(spark, data_dir, "messages"))


def idle_timeout_tuning(
    spark: SparkSession, data_dir: str, timeouts_ms: Sequence[int] = (1000, 2000, 3000)
) -> DataFrame:
    """Compare batch sizes per destination across several read intervals to help choose a safe timeout."""
    return compare_timeouts(read_table(spark, data_dir, "messages"), timeouts_ms)
