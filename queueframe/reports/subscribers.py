"""Reports on durable subscriber lag and reconnect backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.messages import content_bytes, select_message_metadata
from queueframe.plans.intervals import join_periods, explode_periods_by_day
from queueframe.plans.lookups import LookupTable
from queueframe.plans.running import RunningAggregate, with_running_aggregates
from queueframe.sources.tables import read_table
from queueframe.storage.workspace import materialize
from queueframe.subscribers import fan_out_to_subscribers, get_durable_subscriptions


def compute_subscriber_lag(
    messages: DataFrame, subscriptions: DataFrame, acks: DataFrame
) -> DataFrame:
    """Return due, acknowledged and pending counts and the oldest pending enqueue time per durable subscription."""
    subscribed = LookupTable(subscriptions.selectExpr("topic AS queue"), "queue").join(
        messages, "message_id", "left_semi"
    )
    expected_deliveries = fan_out_to_subscribers(
        select_message_metadata(subscribed, "queue", "enqueued_at"), subscriptions
    )
    acked = acks.selectExpr("message_id", "client_id", "true AS acked").distinct()
    with_acks = expected_deliveries.join(
        acked, ["message_id", "client_id"], "left"
    ).withColumnRenamed("queue", "topic")
    with_all_subscriptions = with_acks.unionByName(
        subscriptions.select("topic", "client_id"), allowMissingColumns=True
    )
    return with_all_subscriptions.groupBy("topic", "client_id").agg(
        F.expr("count(message_id) AS due"),
        F.expr("count(acked) AS acknowledged"),
        F.expr("count(message_id) - count(acked) AS behind"),
        F.expr("min(IF(acked, NULL, enqueued_at)) AS oldest_open_at"),
    )


def offline_periods(sessions: DataFrame) -> DataFrame:
    """Return each durable session with `offline_since`, the time its subscriber last disconnected.

    The value is null for a subscriber's first session and for sessions that overlap an earlier one.
    """
    order = ["started_at", "session_id"]
    with_previous_state = with_running_aggregates(
        sessions.filter("client_id <> ''"),
        ["topic", "client_id"],
        last_stop=RunningAggregate("max", "stopped_at", order),
        still_running=RunningAggregate("max", "stopped_at IS NULL", order),
    )
    offline_since = "IF(NOT still_running AND last_stop < started_at, last_stop, NULL) AS offline_since"
    return with_previous_state.selectExpr(*sessions.columns, offline_since)


def catch_up_sizes(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return, per durable session, the count and size of messages published while its subscriber was offline."""
    durable_sessions = materialize(offline_periods(sessions))
    periods = durable_sessions.filter("offline_since IS NOT NULL").selectExpr(
        "session_id",
        "topic AS queue",
        "offline_since AS opens_at",
        "started_at AS closes_at",
    )
    daily_periods = materialize(explode_periods_by_day(periods, messages))
    arrivals = messages.select("message_id", "queue", "enqueued_at", content_bytes())
    missed = select_message_metadata(
        join_periods(arrivals, daily_periods), "session_id", "content_bytes"
    )
    backlog_sizes = missed.groupBy("session_id").agg(
        F.expr("count(*) AS messages"), F.expr("sum(content_bytes) AS content_bytes")
    )
    return (
        durable_sessions.select("session_id", "offline_since")
        .join(backlog_sizes, "session_id", "left")
        .fillna(0, ["messages", "content_bytes"])
    )


def subscriber_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag of every durable subscriber."""
    subscriptions = materialize(
        get_durable_subscriptions(read_table(spark, data_dir, "subscriptions"))
    )
    return compute_subscriber_lag(
        read_table(spark, data_dir, "messages"),
        subscriptions,
        read_table(spark, data_dir, "acks"),
    )


def reconnect_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog each durable subscriber accumulated while offline, for every connection."""
    return catch_up_sizes(
        read_table(spark, data_dir, "messages"),
        read_table(spark, data_dir, "subscriptions"),
    )
