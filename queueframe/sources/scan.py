"""Batch source for queues."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from queueframe.destinations import WILDCARD
from queueframe.messages import IS_NOT_TEXT, IS_TEXT, to_envelope, exclude_messages
from queueframe.operators.body_kinds import require_text
from queueframe.options import Options, SourceOptions
from queueframe.sources.consume import QueueConsumer
from queueframe.sources.drain import take_until_idle
from queueframe.sources.tables import open_store
from queueframe.storage.quarantine import NOT_TEXT, Quarantine
from queueframe.storage.store import MessageStore
from queueframe.storage.workspace import new_scratch_path

log = logging.getLogger(__name__)


def read_queue(
    store: MessageStore,
    options: Options,
    schema: StructType | str | None = None,
    quarantine: Quarantine | None = None,
    started_at: str | datetime | None = None,
) -> DataFrame:
    """Return the pending messages of the queue set by the `queue` option, as envelopes.

    The envelope schema is fixed, so `schema` is ignored. A pending non-text message fails the read
    unless a `quarantine` is provided. The read is non-destructive unless the `acknowledge` option
    is true. In that case a `QueueConsumer` consumes the messages eagerly, and the returned
    DataFrame yields the same messages every time it is evaluated.

    With `started_at`, the read behaves like a receiver that connects at that time: it stops at the
    first idle gap longer than `receiver.timeout`. By default, all stored messages are scanned.
    """
    source = SourceOptions.for_batch(options)
    if schema is not None:
        log.info("Messages have a fixed schema; the one supplied is ignored")
    messages = store.messages(source.destination)
    acks = store.acks(source.destination)
    if started_at is not None:
        messages = take_until_idle(
            exclude_messages(messages, acks), started_at, source.idle_ms
        )
    if quarantine:
        quarantine.add_new(
            exclude_messages(messages.filter(IS_NOT_TEXT), acks), NOT_TEXT
        )
    if not source.acknowledge:
        pending = exclude_messages(
            messages.filter(IS_TEXT) if quarantine else messages, acks
        )
        return to_envelope(pending if quarantine else require_text(pending))
    if not quarantine:
        require_text(exclude_messages(messages.filter(IS_NOT_TEXT), acks)).count()
    return QueueConsumer(store, options).consume(
        run=1, pending=exclude_messages(messages, acks)
    )


def queue_scan(spark: SparkSession, data_dir: str, queue: str = "orders") -> DataFrame:
    """Count and then return a queue's pending messages. Scanning does not consume them."""
    store = open_store(spark, data_dir)
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    pending = read_queue(store, {"queue": queue}, quarantine=quarantine)
    log.info("%d text messages are pending on the queue %r", pending.count(), queue)
    return pending


def fixed_schema_scan(
    spark: SparkSession, data_dir: str, schema: str = "content bigint, extra string"
) -> DataFrame:
    """Return the pending messages of all queues in the envelope schema, regardless of `schema`."""
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    return read_queue(
        open_store(spark, data_dir), {"queue": WILDCARD}, schema, quarantine
    )
