"""Resequence the messages in each conversation by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queueframe.messages import IS_CORRELATED, event_time
from queueframe.plans.running import RunningAggregate, with_running_aggregates
from queueframe.sources.tables import read_table


def resequence(messages: DataFrame) -> DataFrame:
    """Return each correlated message's `position` in its conversation, flagging out-of-order arrivals."""
    correlated = messages.filter(IS_CORRELATED).select(
        "message_id", "correlation_id", "enqueued_at", event_time().alias("sent_at")
    )
    ranked = with_running_aggregates(
        correlated,
        ["correlation_id"],
        sent_before=RunningAggregate("sum", "1", ["sent_at", "message_id"]),
        arrived_before=RunningAggregate("sum", "1", ["enqueued_at", "message_id"]),
        size=RunningAggregate("sum", "1"),
    )
    return ranked.selectExpr(
        "message_id",
        "correlation_id",
        "coalesce(sent_before, 0) + 1 AS position",
        "size",
        "sent_before IS DISTINCT FROM arrived_before AS displaced",
    )


def conversation_resequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the send order of the messages in each conversation, across destinations."""
    return resequence(read_table(spark, data_dir, "messages"))
