"""Batch reads that stop, like a receiver, at the first idle gap longer than the timeout."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import WILDCARD
from queueframe.functions.times import MICROS_PER_MS, timestamp_literal, to_epoch_micros
from queueframe.messages import (
    ENVELOPE_COLUMNS,
    IS_TEXT,
    to_envelope,
    deduplicate_messages,
)
from queueframe.options import Options, SourceOptions
from queueframe.plans.bursts import aggregate_tick_spans, with_previous_max_end
from queueframe.sources.tables import read_table
from queueframe.storage.workspace import materialize


def drain(
    messages: DataFrame, options: Options, started_at: str | datetime
) -> DataFrame:
    """Return the messages that a consumer starting at `started_at` would receive from each configured queue.

    This includes the backlog, flagged in the `backlog` column, and then each text message that arrives
    within `receiver.timeout` of the previous one. A value of 0 disables the timeout.
    """
    source = SourceOptions.for_batch(options)
    received = take_until_idle(
        messages.filter(source.destination.matches()).filter(IS_TEXT),
        started_at,
        source.idle_ms,
    )
    flagged = deduplicate_messages(received).withColumn(
        "backlog", F.col("enqueued_at") <= timestamp_literal(started_at)
    )
    return to_envelope(flagged, "backlog").select(*ENVELOPE_COLUMNS, "backlog")


def take_until_idle(
    messages: DataFrame, started_at: str | datetime, timeout_ms: int
) -> DataFrame:
    """Return the messages enqueued before their queue's first idle timeout after `started_at`, or all if it is 0."""
    if not timeout_ms:
        return messages
    idle_gaps = materialize(_find_first_idle_gaps(messages, started_at, timeout_ms))
    joined = messages.join(idle_gaps, "queue", "left").filter(
        "resumes_at IS NULL OR enqueued_at < resumes_at"
    )
    return joined.select(messages.columns)


def drain_until_idle(
    spark: SparkSession, data_dir: str, started_at: str = "2024-01-11"
) -> DataFrame:
    """Drain every queue starting at `started_at`, using the default timeout."""
    return drain(
        read_table(spark, data_dir, "messages"), {"queue": WILDCARD}, started_at
    )


def _find_first_idle_gaps(
    messages: DataFrame, started_at: str | datetime, timeout_ms: int
) -> DataFrame:
    """Return the arrival time that ends each queue's first idle gap longer than the timeout.

    Duplicates do not affect the gaps, so no deduplication is needed.
    """
    after_start = messages.filter(
        F.col("enqueued_at") > timestamp_literal(started_at)
    ).withColumn("content_bytes", F.lit(0))
    spans = with_previous_max_end(
        aggregate_tick_spans(after_start, timeout_ms), timeout_ms
    )
    after_gap = spans.filter(
        f"first_us - coalesce(reach_us, {to_epoch_micros(started_at)}L) > {timeout_ms * MICROS_PER_MS}L"
    )
    return after_gap.groupBy("queue").agg(
        F.expr("timestamp_micros(min(first_us)) AS resumes_at")
    )
