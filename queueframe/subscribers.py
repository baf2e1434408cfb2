"""Durable subscriptions and message fan-out to subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.plans.lookups import LookupTable


def get_durable_subscriptions(sessions: DataFrame) -> DataFrame:
    """Return one row per topic and non-empty client ID, with its earliest session start as `subscribed_at`."""
    durable_sessions = sessions.filter("client_id <> ''")
    return durable_sessions.groupBy("topic", "client_id").agg(
        F.min("started_at").alias("subscribed_at")
    )


def fan_out_to_subscribers(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return each message once per `client_id` subscribed to its topic at enqueue time."""
    subscribers = LookupTable(
        subscriptions.withColumnRenamed("topic", "queue"), "queue"
    )
    return (
        subscribers.join(messages, "message_id")
        .filter("enqueued_at >= subscribed_at")
        .drop("subscribed_at")
    )
