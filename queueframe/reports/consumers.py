"""Reports on consumer stalls and retry outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queueframe.functions.times import MICROS_PER_MINUTE, MICROS_PER_MS, floor_div
from queueframe.plans.bursts import with_previous_max_end
from queueframe.plans.running import RunningAggregate, with_running_in_slices
from queueframe.reports.audits import failed_messages
from queueframe.reports.backlog import with_first_ack
from queueframe.sources.tables import read_table
from queueframe.storage.workspace import materialize

STALL_MINUTES = 60


def find_stalls(
    messages: DataFrame, acks: DataFrame, threshold_minutes: int = STALL_MINUTES
) -> DataFrame:
    """Find periods longer than the threshold in which a queue had pending messages but none was dequeued.

    Only messages that were eventually acknowledged count as pending, so one that is never consumed
    does not turn every idle hour into a stall. Dequeues are aggregated into time buckets as wide as
    the threshold, so a stall cannot fit inside a single bucket.
    """
    threshold_us = threshold_minutes * MICROS_PER_MINUTE
    acked = with_first_ack(messages, acks).filter("acked_at IS NOT NULL")
    dequeues = acked.withColumn(
        "left_us", F.expr("unix_micros(greatest(acked_at, enqueued_at))")
    )
    buckets = dequeues.groupBy(
        "queue", floor_div("left_us", threshold_us).alias("tick")
    ).agg(
        F.expr("min(left_us) AS first_us"),
        F.expr("max(left_us) AS last_us"),
        F.expr("unix_micros(min(enqueued_at)) AS oldest_us"),
    )
    with_previous_end = with_previous_max_end(
        materialize(buckets), threshold_us // MICROS_PER_MS
    ).withColumn("slice_back", -F.col("slice"))
    oldest_in_later_buckets = RunningAggregate("min", "oldest_us", [F.desc("first_us")])
    with_oldest_pending = with_running_in_slices(
        with_previous_end, ["queue"], "slice_back", later_us=oldest_in_later_buckets
    )
    periods = with_oldest_pending.withColumn(
        "since_us", F.expr("greatest(reach_us, least(oldest_us, later_us))")
    )
    return periods.filter(f"first_us - since_us > {threshold_us}L").selectExpr(
        "queue",
        "timestamp_micros(since_us) AS stalled_at",
        "timestamp_micros(first_us) AS resumed_at",
        f"(first_us - since_us) div {MICROS_PER_MS} AS stalled_ms",
    )


def summarize_retries(
    rollbacks: DataFrame, messages: DataFrame, acks: DataFrame
) -> DataFrame:
    """Count, per queue, the messages that `reached` each number of `failures` and those that then `recovered`.

    Once `recovered` drops to zero, further retries are wasted, which indicates the dead-letter limit to set.
    """
    by_failure_count = failed_messages(rollbacks, messages, acks).groupBy(
        "queue", "failures"
    )
    counts = by_failure_count.agg(
        F.expr("count(*) AS messages"), F.expr("count_if(recovered) AS recovered")
    )
    cumulative_count = F.sum("messages").over(
        Window.partitionBy("queue").orderBy(F.desc("failures"))
    )
    return counts.select(
        "queue", "failures", cumulative_count.alias("reached"), "recovered"
    )


def consumer_stalls(
    spark: SparkSession, data_dir: str, threshold_minutes: int = STALL_MINUTES
) -> DataFrame:
    """Report each queue's consumer stalls longer than the threshold (one hour by default)."""
    return find_stalls(
        read_table(spark, data_dir, "messages"),
        read_table(spark, data_dir, "acks"),
        threshold_minutes,
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often retries succeed on each queue, to help choose its dead-letter limit."""
    return summarize_retries(
        *(
            read_table(spark, data_dir, table)
            for table in ("rollbacks", "messages", "acks")
        )
    )
