"""Batch sink that publishes each DataFrame row as a text message."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import queue, topic
from queueframe.functions.row_text import to_message_bodies
from queueframe.messages import to_envelope
from queueframe.options import Options, get_required_option
from queueframe.sources.tables import read_table
from queueframe.storage.store import MessageStore

log = logging.getLogger(__name__)

APPENDING_MODES = ("append", "error", "errorifexists", "ignore", "default")


class OverwriteNotSupportedError(ValueError):
    """Raised for the overwrite save mode, because published messages cannot be retracted."""


def check_save_mode(mode: str) -> None:
    """Reject overwrite and unknown save modes. Queues always exist and are append-only, so all other modes append."""
    if mode.lower() == "overwrite":
        raise OverwriteNotSupportedError("A queue cannot be overwritten")
    if mode.lower() not in APPENDING_MODES:
        raise ValueError(f"Unknown save mode {mode!r}; use one of {APPENDING_MODES}")


def publish(
    rows: DataFrame, store: MessageStore, options: Options, mode: str = "errorifexists"
) -> DataFrame:
    """Publish every row, including duplicates, as a text message to the queue set by the `queue` option.

    The write does not shuffle. Returns `rows` unchanged, so it can be chained in the middle of a
    pipeline: `rows.transform(publish, store, {"queue": "audit"})`.
    """
    destination = queue(get_required_option(options, "queue"))
    check_save_mode(mode)
    store.send(to_message_bodies(rows), destination)
    return rows


def publish_batch(
    rows: DataFrame, store: MessageStore, topic_name: str, writer: str, batch_id: int
) -> bool:
    """Publish a batch to a topic unless the writer already sent this or a later batch id. Return True if sent."""
    return store.send(to_message_bodies(rows), topic(topic_name), writer, batch_id)


def queue_publish(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish three outbox columns to the `out` queue and return the queue's messages."""
    store = MessageStore(spark, store_dir)
    publish(
        read_table(spark, data_dir, "outbox").select("event_type", "amount", "urgent"),
        store,
        {"queue": "out"},
    )
    return to_envelope(store.messages(queue("out")))


def publish_save_modes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the accounts table with each save mode and count the queued messages per body."""
    store = MessageStore(spark, store_dir)
    accounts = read_table(spark, data_dir, "accounts").select("account_name", "tier")
    for mode in ("append", "overwrite", "errorifexists", "ignore"):
        try:
            publish(accounts, store, {"queue": "accounts"}, mode)
        except OverwriteNotSupportedError as exc:
            log.info("Nothing was published in the mode %s: %s", mode, exc)
    return (
        store.messages(queue("accounts"))
        .groupBy("content")
        .agg(F.count("*").alias("copies"))
    )


def publish_passthrough(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish outbox rows to the `first` and `second` queues in one chain and return the original typed rows."""
    store = MessageStore(spark, store_dir)
    rows = read_table(spark, data_dir, "outbox").select(
        "outbox_id", "amount", "created_at", "note", "tags"
    )
    return rows.transform(publish, store, {"queue": "first"}).transform(
        publish, store, {"queue": "second"}
    )


def topic_publish_batch(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the documents to the `docs` topic as batch 0, replay the batch, and return the topic's messages."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    store = MessageStore(spark, store_dir)
    publish_batch(documents, store, "docs", writer="documents", batch_id=0)
    reopened_store = MessageStore(spark, store.root)
    publish_batch(documents, reopened_store, "docs", writer="documents", batch_id=0)
    return to_envelope(reopened_store.messages(topic("docs"))).drop("messageId")
