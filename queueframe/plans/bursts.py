"""Sessionize each destination's messages into bursts, split wherever inactivity exceeds a gap.

`session_window` would shuffle an entire destination to one task. Instead, messages are pre-aggregated
into time buckets (ticks) no wider than the gap, so a bucket never crosses a burst boundary. The number
of rows to sort then scales with the time range rather than the message volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queueframe.functions.times import MICROS_PER_MS, floor_div
from queueframe.plans.running import RunningAggregate, with_running_in_slices

SPAN_SCHEMA = "queue string, first_us bigint, last_us bigint, messages bigint, content_bytes bigint"

_TICKS_PER_SLICE = 100_000


def tick(width_ms: int) -> Column:
    """Return the index of the time bucket containing `enqueued_at`, as the `tick` column."""
    if width_ms <= 0:
        raise ValueError(f"A gap must be positive, not {width_ms} ms")
    return floor_div("unix_micros(enqueued_at)", width_ms * MICROS_PER_MS).alias("tick")


def aggregate_tick_spans(messages: DataFrame, width_ms: int) -> DataFrame:
    """Aggregate rows with `queue`, `enqueued_at` and `content_bytes` into one span per destination and tick."""
    return messages.groupBy("queue", tick(width_ms)).agg(
        F.expr("unix_micros(min(enqueued_at)) AS first_us"),
        F.expr("unix_micros(max(enqueued_at)) AS last_us"),
        F.expr("count(*) AS messages"),
        F.expr("sum(content_bytes) AS content_bytes"),
    )


def with_previous_max_end(
    spans: DataFrame, width_ms: int, keys: Sequence[str] = ("queue",)
) -> DataFrame:
    """Add `reach_us`: the maximum end time of the group's preceding spans, or null for its first span."""
    sliced = spans.withColumn(
        "slice", floor_div("first_us", width_ms * MICROS_PER_MS * _TICKS_PER_SLICE)
    )
    return with_running_in_slices(
        sliced, keys, "slice", reach_us=RunningAggregate("max", "last_us", ["first_us"])
    )


def assign_burst_ids(
    spans: DataFrame,
    width_ms: int,
    gap_ms: Column | None = None,
    keys: Sequence[str] = ("queue",),
) -> DataFrame:
    """Add `burst`, a zero-based index of each group's bursts in time order.

    Spans may overlap, but start times must be unique within a group. The gap defaults to the tick
    width; pass a `gap_ms` column to use a longer one.
    """
    gap_us = (F.lit(width_ms) if gap_ms is None else gap_ms).cast(
        "bigint"
    ) * MICROS_PER_MS
    exceeds_gap = F.coalesce(F.expr("first_us - reach_us") > gap_us, F.lit(False))
    with_boundaries = with_previous_max_end(spans, width_ms, keys).withColumn(
        "opens", exceeds_gap.cast("bigint")
    )
    with_boundary_counts = with_running_in_slices(
        with_boundaries,
        keys,
        "slice",
        opened=RunningAggregate("sum", "opens", ["first_us"]),
    )
    return with_boundary_counts.select(
        *spans.columns, F.expr("coalesce(opened, 0) + opens AS burst")
    )


def sum_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each group into one span covering its full time range, summing message and byte counts."""
    start_aggs = [] if "first_us" in keys else [F.expr("min(first_us) AS first_us")]
    return spans.groupBy(*keys).agg(
        *start_aggs,
        F.expr("max(last_us) AS last_us"),
        F.expr("sum(messages) AS messages"),
        F.expr("sum(content_bytes) AS content_bytes"),
    )


def merge_spans(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Merge any combination of tick and burst spans into one row per burst."""
    with_burst_ids = assign_burst_ids(sum_spans(spans, "queue", "first_us"), gap_ms)
    return sum_spans(with_burst_ids, "queue", "burst").drop("burst")
