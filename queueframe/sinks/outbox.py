"""Resume a partially completed outbox publish."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import Destination, queue
from queueframe.functions.row_text import to_message_bodies
from queueframe.messages import IS_TEXT
from queueframe.sources.tables import open_store, read_table
from queueframe.storage.store import MessageStore

# Captures the leading integer key of a serialized row that has at least two fields.
_LEADING_KEY_PATTERN = r"^\[(-?[0-9]+),"


def publish_missing(
    df: DataFrame, store: MessageStore, destination: Destination, columns: Sequence[str]
) -> None:
    """Publish the rows that have not yet been sent to the destination.

    The first of `columns` must be a unique integer key. It is matched against the first field of existing text messages.
    """
    sent_keys = (
        store.messages(destination)
        .filter(IS_TEXT)
        .select(_leading_key().alias("_sent"))
        .distinct()
    )
    unsent = df.join(
        sent_keys, F.col(columns[0]).cast("string") == F.col("_sent"), "left_anti"
    )
    store.send(to_message_bodies(unsent.select(*columns)), destination)


def outbox_publish_resume(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the outbox rows missing from the `exports` queue, and return the added messages."""
    store = open_store(spark, data_dir, store_dir)
    exports = queue("exports")
    publish_missing(
        read_table(spark, data_dir, "outbox"),
        store,
        exports,
        ["outbox_id", "event_type", "amount", "note"],
    )
    published = MessageStore(spark, store.root).messages(exports)
    return published.select(_leading_key().cast("bigint").alias("outbox_id"), "content")


def _leading_key() -> Column:
    return F.regexp_extract("content", _LEADING_KEY_PATTERN, 1)
