"""Detect and remove duplicate messages that a producer resent under a new id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queueframe.destinations import ALL_QUEUES
from queueframe.functions.times import MICROS_PER_MINUTE
from queueframe.messages import IS_CORRELATED, IS_TEXT, MESSAGE_SCHEMA, exclude_messages
from queueframe.plans.running import RunningAggregate, with_running_aggregates
from queueframe.sources.tables import read_table, table_path
from queueframe.storage.append_table import AppendTable
from queueframe.storage.workspace import resolve_result_folder

RESEND_MINUTES = 10


def find_resends(
    messages: DataFrame, within_minutes: int = RESEND_MINUTES
) -> DataFrame:
    """Return each resend with `original_id`, the message that started its chain of consecutive resends.

    A resend arrives within `within_minutes` of the previous message with the same queue, correlation id and body.
    Bodies are compared by SHA-256 hash, so only 32 bytes per body are shuffled.
    """
    hashed_messages = messages.filter(
        f"{IS_CORRELATED} AND content IS NOT NULL"
    ).selectExpr(
        "message_id",
        "queue",
        "correlation_id",
        "unhex(sha2(content, 256)) AS digest",
        "unix_micros(enqueued_at) AS at_us",
    )
    order_by = ["at_us", "message_id"]
    is_resend = f"at_us - previous_us <= {within_minutes * MICROS_PER_MINUTE}L"
    with_originals = with_running_aggregates(
        hashed_messages,
        ["queue", "correlation_id", "digest"],
        previous_us=RunningAggregate("max", "at_us", order_by),
        original=RunningAggregate(
            "max", f"IF({is_resend}, NULL, struct(at_us, message_id))", order_by
        ),
    )
    return with_originals.filter(is_resend).selectExpr(
        "message_id", "queue", "original.message_id AS original_id"
    )


def resend_filter(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the text messages from all queues, excluding resends, to the `clean` table.

    Returns both the clean messages and the resends, with `original_id` set only for resends.
    """
    output_dir = resolve_result_folder(
        spark, work_dir, "resend-filter", [table_path(data_dir, "messages")]
    )
    messages = (
        read_table(spark, data_dir, "messages")
        .filter(ALL_QUEUES.matches())
        .filter(IS_TEXT)
    )
    resends_table = AppendTable(
        spark,
        f"{output_dir}/resends",
        "message_id string, queue string, original_id string",
    )
    clean_table = AppendTable(spark, f"{output_dir}/clean", MESSAGE_SCHEMA)
    resends_table.append(find_resends(messages), "all")
    clean_table.append(exclude_messages(messages, resends_table.read()), "all")
    return (
        clean_table.read()
        .selectExpr("message_id", "queue", "CAST(NULL AS string) AS original_id")
        .union(resends_table.read())
    )
