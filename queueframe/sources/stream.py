"""Streaming source for queues and topics."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queueframe.destinations import QUEUE
from queueframe.functions.times import timestamp_literal
from queueframe.messages import IS_TEXT, to_envelope, deduplicate_messages
from queueframe.operators.body_kinds import require_text
from queueframe.options import Options, SourceOptions
from queueframe.storage.store import MessageStore

log = logging.getLogger(__name__)

NOT_DURABLE_WARNING = "A subscription without a client id is not durable: it gets no backlog and keeps no position"


def read_stream(
    store: MessageStore,
    options: Options,
    schema: StructType | str | None = None,
    skip_non_text: bool = False,
) -> DataFrame:
    """Return a streaming DataFrame of envelopes for use with Spark's built-in operators and sinks.

    Messages are deduplicated, and those already acknowledged when the DataFrame is created are
    excluded. Spark keeps every message id in its state store. Use a `Receiver` to acknowledge
    messages or to run indefinitely without unbounded state.
    """
    source = validate_stream_source(options, schema)
    if source.acknowledge:
        raise ValueError(
            "A frame cannot tell when its rows are handled; acknowledge with a Receiver"
        )
    acks = filter_acks_for_reader(store.acks(source.destination), source).select(
        "message_id"
    )
    messages = read_source_messages(store, source).join(acks, "message_id", "left_anti")
    messages = messages.filter(IS_TEXT) if skip_non_text else require_text(messages)
    return to_envelope(deduplicate_messages(messages))


def validate_stream_source(
    options: Options, schema: StructType | str | None = None
) -> SourceOptions:
    """Validate a stream reader's arguments before the query starts and return the parsed options."""
    if schema is not None:
        raise ValueError("A message stream has a fixed schema and takes no other")
    return SourceOptions.for_stream(options)


def read_source_messages(store: MessageStore, source: SourceOptions) -> DataFrame:
    """Stream all of a queue's stored messages, or a topic's messages since this reader subscribed."""
    messages = store.stream(source.destination, source.max_files, source.max_bytes)
    if source.destination.kind == QUEUE:
        return messages
    return messages.filter(F.col("enqueued_at") >= _subscribed_at(store, source))


def filter_acks_for_reader(acks: DataFrame, source: SourceOptions) -> DataFrame:
    """Return the acknowledgements that apply to this reader: all of them for a queue, only its own for a topic."""
    return (
        acks
        if source.destination.kind == QUEUE
        else acks.filter(F.col("client_id") == F.lit(source.client_id))
    )


def _subscribed_at(store: MessageStore, source: SourceOptions) -> Column:
    """Return the subscription's start time, registering a durable subscription on first use."""
    now = timestamp_literal(datetime.now(UTC))
    if not source.client_id:
        log.warning(NOT_DURABLE_WARNING)
        return now
    if source.destination.is_wildcard:
        raise ValueError(
            "A durable subscription names one topic, so that retention can tell what it still needs"
        )
    topic = F.lit(source.destination.uri)
    client_id = F.lit(source.client_id)
    existing = store.subscriptions().filter(
        (F.col("topic") == topic) & (F.col("client_id") == client_id)
    )
    if row := existing.select(F.unix_micros("subscribed_at")).first():
        return F.timestamp_micros(F.lit(row[0]))
    store.subscribe(
        store.spark.range(1).select(
            topic.alias("topic"),
            client_id.alias("client_id"),
            now.alias("subscribed_at"),
        )
    )
    return now
