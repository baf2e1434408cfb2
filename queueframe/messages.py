"""Schemas and helpers for stored messages and the envelopes returned by readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queueframe.plans.narrowing import prefilter_by_keys

# `properties` holds metadata added by forwarding jobs, such as the original message id.
MESSAGE_SCHEMA = (
    "message_id string, queue string, content string, correlation_id string, jms_type string, "
    "body_kind string, sent_at timestamp, enqueued_at timestamp, properties map<string,string>"
)
ACK_SCHEMA = "message_id string, client_id string, acked_at timestamp"
ACK_COLUMNS = ("message_id", "client_id", "acked_at")

# Maps each envelope column to its stored source column. The column order is fixed.
ENVELOPE_SOURCES = {
    "content": "content",
    "correlationId": "correlation_id",
    "jmsType": "jms_type",
    "messageId": "message_id",
    "queue": "queue",
}
ENVELOPE_COLUMNS = tuple(ENVELOPE_SOURCES)
ENVELOPE_SCHEMA = ", ".join(f"{name} string" for name in ENVELOPE_COLUMNS)

IS_TEXT = "body_kind = 'text'"
IS_NOT_TEXT = "body_kind IS DISTINCT FROM 'text'"
IS_CORRELATED = "correlation_id <> ''"


def to_envelope(messages: DataFrame, *leading_columns: str) -> DataFrame:
    """Project stored messages onto the five envelope columns, preceded by any `leading_columns`."""
    envelope_exprs = [
        f"{source} AS {name}" for name, source in ENVELOPE_SOURCES.items()
    ]
    return messages.selectExpr(*leading_columns, *envelope_exprs)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by `message_id`. Redelivered messages are identical in every column.

    Duplicates are dropped map-side before the shuffle, and the result stays partitioned by
    id, so a subsequent join on the id does not shuffle the messages again.
    """
    return messages.dropDuplicates(["message_id"])


def select_messages_by_id(messages: DataFrame, selected: DataFrame) -> DataFrame:
    """Inner join deduplicated messages to the materialized table `selected` on `message_id`."""
    return deduplicate_messages(
        prefilter_by_keys(messages, "message_id", selected.select("message_id"))
    ).join(selected, "message_id")


def select_message_metadata(messages: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per message with its id and the given columns, for reports that do not need the body."""
    return messages.select("message_id", *columns).distinct()


def exclude_messages(messages: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate messages and anti-join them by id against `excluded`, such as a table of acknowledgements.

    Every reader runs this step, which costs one shuffle per side. Ids share long prefixes, so both
    sides are sorted by a hash of the id first, which makes most comparisons a single instruction.
    """
    join_keys = ["_id_hash", "message_id"]
    id_hash = F.xxhash64("message_id").alias("_id_hash")
    excluded_ids = excluded.select(id_hash, "message_id").distinct()
    return (
        messages.select("*", id_hash)
        .dropDuplicates(join_keys)
        .join(excluded_ids, join_keys, "left_anti")
        .drop("_id_hash")
    )


def content_bytes() -> Column:
    """Return the body size in UTF-8 bytes, or 0 for a null body."""
    return F.expr("CAST(coalesce(octet_length(content), 0) AS bigint)").alias(
        "content_bytes"
    )


def event_time() -> Column:
    """Return `sent_at`, falling back to `enqueued_at` if the sender set no timestamp."""
    return F.coalesce("sent_at", "enqueued_at")


def properties(**values: str | Column) -> Column:
    """Build a `properties` map from the given columns, cast to strings."""
    entries = [
        (F.lit(name), F.col(v) if isinstance(v, str) else v)
        for name, v in values.items()
    ]
    return F.create_map(
        *(column.cast("string") for entry in entries for column in entry)
    ).alias("properties")
