"""Copy a deterministic sample of complete conversations to a topic for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queueframe.destinations import Destination, topic
from queueframe.messages import IS_CORRELATED, IS_TEXT, exclude_messages, properties
from queueframe.sources.tables import read_table
from queueframe.storage.store import MessageStore

TAP_TOPIC = topic("tap")
TAP_SHARE = 0.1

_HASH_BUCKETS = 1_000_000


def sample_conversations(messages: DataFrame, fraction: float = TAP_SHARE) -> DataFrame:
    """Return all messages from approximately `fraction` of the conversations.

    A message without a correlation id counts as its own conversation. Sampling uses a hash of the
    conversation id, so it is deterministic and needs no shuffle.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share lies between 0 and 1, not {fraction}")
    hash_expr = f"IF({IS_CORRELATED}, xxhash64('conversation', correlation_id), xxhash64('message', message_id))"
    return messages.filter(
        f"pmod({hash_expr}, {_HASH_BUCKETS}) < {fraction * _HASH_BUCKETS}"
    )


def tap(
    messages: DataFrame,
    store: MessageStore,
    target: Destination = TAP_TOPIC,
    fraction: float = TAP_SHARE,
) -> None:
    """Copy sampled text messages to `target`, skipping those already copied. No messages are acknowledged."""
    sample = sample_conversations(
        messages.filter(f"{IS_TEXT} AND properties.tap_of IS NULL"), fraction
    )
    copied_ids = read_tapped_messages(store, target).selectExpr(
        "source_id AS message_id"
    )
    new_messages = exclude_messages(sample, copied_ids)
    tap_properties = properties(tap_of="message_id", source_queue="queue")
    store.send(
        new_messages.select("content", "correlation_id", "jms_type", tap_properties),
        target,
    )


def read_tapped_messages(
    store: MessageStore, target: Destination = TAP_TOPIC
) -> DataFrame:
    """Return the messages copied to a tap topic, with their source id and queue."""
    return (
        store.messages(target)
        .filter("properties.tap_of IS NOT NULL")
        .selectExpr(
            "properties.tap_of AS source_id",
            "properties.source_queue AS source_queue",
            "correlation_id",
            "content",
        )
    )


def wire_tap_sample(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Copy about 10% of conversations to the tap topic, and return the copied messages."""
    store = MessageStore(spark, store_dir)
    tap(read_table(spark, data_dir, "messages"), store)
    return read_tapped_messages(store)
