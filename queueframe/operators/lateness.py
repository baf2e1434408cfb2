"""Detect and separate late-arriving messages using a per-destination watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queueframe.functions.times import MICROS_PER_MINUTE, millis_between
from queueframe.messages import MESSAGE_SCHEMA, exclude_messages, select_messages_by_id
from queueframe.plans.running import RunningAggregate, with_running_aggregates
from queueframe.sources.tables import read_table, table_path
from queueframe.storage.append_table import AppendTable
from queueframe.storage.workspace import (
    run_in_parallel,
    materialize,
    resolve_result_folder,
)

LATE_MINUTES = 10


def find_late_messages(
    messages: DataFrame, limit_minutes: int = LATE_MINUTES
) -> DataFrame:
    """Return the messages that a watermark delay of `limit_minutes` would drop, with `frontier` and `behind_ms`.

    `frontier` is the maximum `sent_at` among messages that arrived strictly earlier on the same destination.
    """
    if limit_minutes < 0:
        raise ValueError("The lateness limit cannot be negative")
    timestamps = messages.filter("sent_at IS NOT NULL").select(
        "message_id", "queue", "enqueued_at", "sent_at"
    )
    # Break ties by ascending `sent_at` so messages with the same arrival time cannot make each other late.
    max_sent_at = RunningAggregate(
        "max", "sent_at", ["enqueued_at", "sent_at", "message_id"]
    )
    late_messages = with_running_aggregates(
        timestamps, ["queue"], frontier=max_sent_at
    ).filter(
        f"unix_micros(frontier) - unix_micros(sent_at) > {limit_minutes * MICROS_PER_MINUTE}L"
    )
    return late_messages.select(
        "message_id",
        "frontier",
        millis_between("sent_at", "frontier").alias("behind_ms"),
    )


def late_message_split(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    limit_minutes: int = LATE_MINUTES,
) -> DataFrame:
    """Write late and on-time messages to separate tables, and return the late ones."""
    output_dir = resolve_result_folder(
        spark,
        work_dir,
        "late-messages",
        [table_path(data_dir, "messages")],
        limit_minutes,
    )
    messages = read_table(spark, data_dir, "messages")
    delays = materialize(find_late_messages(messages, limit_minutes))
    late_table = AppendTable(
        spark,
        f"{output_dir}/late",
        f"{MESSAGE_SCHEMA}, frontier timestamp, behind_ms bigint",
    )
    on_time_table = AppendTable(spark, f"{output_dir}/on_time", MESSAGE_SCHEMA)
    run_in_parallel(
        spark,
        lambda: late_table.append(select_messages_by_id(messages, delays), "all"),
        lambda: on_time_table.append(exclude_messages(messages, delays), "all"),
    )
    return late_table.read().select("message_id", "queue", "frontier", "behind_ms")
