"""Reports on queue backlog, queue depth and acknowledgement latency."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queueframe.destinations import ALL_QUEUES
from queueframe.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MS,
    floor_div,
    timestamp_literal,
    to_epoch_micros,
    millis_between,
)
from queueframe.messages import deduplicate_messages
from queueframe.sources.tables import read_table

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def with_first_ack(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Return each queue message's `queue`, `enqueued_at` and earliest `acked_at` (null if unacknowledged)."""
    arrivals = deduplicate_messages(
        messages.filter(ALL_QUEUES.matches()).select(
            "message_id", "queue", "enqueued_at"
        )
    )
    return arrivals.join(
        acks.groupBy("message_id").agg(F.min("acked_at").alias("acked_at")),
        "message_id",
        "left",
    )


def backlog_at(
    messages: DataFrame, acks: DataFrame, destinations: DataFrame, as_of: str | datetime
) -> DataFrame:
    """Count arrived, pending and overdue messages at `as_of` (exclusive) for every used or configured queue."""
    cutoff = timestamp_literal(as_of)
    states = with_first_ack(
        messages, acks.filter(F.col("acked_at") < cutoff)
    ).withColumn("arrived", F.col("enqueued_at") < cutoff)
    # Subtract one microsecond before flooring to milliseconds, so that `>=` means strictly over the limit.
    exceeds_max_wait = floor_div(
        f"{to_epoch_micros(as_of)}L - unix_micros(enqueued_at) - 1", MICROS_PER_MS
    ) >= F.col("max_wait_ms")
    flagged = states.join(destinations, "queue", "left").select(
        "queue",
        "arrived",
        F.expr("IF(arrived AND acked_at IS NULL, enqueued_at, NULL) AS pending_since"),
        exceeds_max_wait.alias("late"),
    )
    configured_queues = destinations.filter(ALL_QUEUES.matches()).select("queue")
    return (
        flagged.unionByName(configured_queues, allowMissingColumns=True)
        .groupBy("queue")
        .agg(
            F.expr("count_if(arrived) AS arrived"),
            F.expr("count(pending_since) AS pending"),
            F.expr("min(pending_since) AS oldest_pending_at"),
            F.expr("count_if(pending_since IS NOT NULL AND late) AS overdue"),
        )
    )


def depth_timeline(
    messages: DataFrame, acks: DataFrame, start: str | datetime, end: str | datetime
) -> DataFrame:
    """Return hourly enqueue and dequeue counts and end-of-hour depth per queue, from `start` until `end`."""
    num_hours = -((to_epoch_micros(start) - to_epoch_micros(end)) // MICROS_PER_HOUR)

    def build_event(time_expr: str, entered: int, departed: int) -> Column:
        # Clamp events before the period to hour -1, and events after it to hour `num_hours`.
        hour_offset = floor_div(
            f"unix_micros({time_expr}) - {to_epoch_micros(start)}L", MICROS_PER_HOUR
        )
        hour = F.least(F.greatest(hour_offset, F.lit(-1)), F.lit(num_hours))
        return F.struct(
            hour.alias("hour"),
            F.lit(entered).alias("entered"),
            F.lit(departed).alias("departed"),
        )

    dequeue_event = F.when(
        F.col("acked_at").isNotNull(),
        build_event("greatest(acked_at, enqueued_at)", 0, 1),
    )
    events = with_first_ack(messages, acks).select(
        "queue",
        F.inline(
            F.array_compact(F.array(build_event("enqueued_at", 1, 0), dequeue_event))
        ),
    )
    queues = messages.filter(ALL_QUEUES.matches()).select("queue").distinct()
    hour_spine = queues.selectExpr(
        "queue",
        f"explode(sequence(-1L, {num_hours}L)) AS hour",
        "0 AS entered",
        "0 AS departed",
    )
    hourly = (
        events.union(hour_spine)
        .groupBy("queue", "hour")
        .agg(F.expr("sum(entered) AS entered"), F.expr("sum(departed) AS departed"))
    )
    depth = F.expr("sum(entered - departed)").over(
        Window.partitionBy("queue").orderBy("hour")
    )
    return (
        hourly.withColumn("depth", depth)
        .filter(f"hour >= 0 AND hour < {num_hours}")
        .selectExpr(
            "queue",
            f"timestamp_micros({to_epoch_micros(start)}L + hour * {MICROS_PER_HOUR}L) AS hour_start",
            "entered",
            "departed",
            "depth",
        )
    )


def ack_latencies(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 latency from enqueue to first acknowledgement per queue."""
    latency = F.greatest(millis_between("enqueued_at", "acked_at"), F.lit(0))
    by_queue = (
        with_first_ack(messages, acks).filter("acked_at IS NOT NULL").groupBy("queue")
    )
    percentiles = by_queue.agg(
        F.count("*").alias("acknowledged"),
        F.percentile_approx(latency, [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("ms"),
    )
    return percentiles.selectExpr(
        "queue", "acknowledged", "ms[0] AS p50_ms", "ms[1] AS p95_ms", "ms[2] AS p99_ms"
    )


def queue_backlog(
    spark: SparkSession, data_dir: str, as_of: str = "2024-01-21"
) -> DataFrame:
    """Each queue's backlog at a point in time."""
    return backlog_at(
        *(
            read_table(spark, data_dir, table)
            for table in ("messages", "acks", "destinations")
        ),
        as_of,
    )


def queue_depth_timeline(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01",
    end: str = "2024-01-31",
) -> DataFrame:
    """Report each queue's hourly inflow, outflow and depth, to show stalls and recoveries."""
    return depth_timeline(
        read_table(spark, data_dir, "messages"),
        read_table(spark, data_dir, "acks"),
        start,
        end,
    )


def ack_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report acknowledgement latency quantiles per queue."""
    return ack_latencies(
        read_table(spark, data_dir, "messages"), read_table(spark, data_dir, "acks")
    )
