"""Consume a queue or topic subscription as a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from queueframe.destinations import TOPIC, WILDCARD
from queueframe.messages import ENVELOPE_SCHEMA, IS_NOT_TEXT, IS_TEXT, to_envelope
from queueframe.options import Options
from queueframe.plans.extent import TimeCoverage
from queueframe.sources.stream import (
    read_source_messages,
    filter_acks_for_reader,
    validate_stream_source,
)
from queueframe.sources.tables import open_store
from queueframe.storage.quarantine import NOT_TEXT
from queueframe.storage.store import MessageStore
from queueframe.storage.workspace import run_in_parallel
from queueframe.streaming.job import MessageJob

Handler = Callable[[DataFrame, int], object]


class PendingMessageJob(MessageJob):
    """Processes pending messages of any body type from the source configured in its options.

    With a new `folder` or none, it reads all pending messages; with an existing one, it resumes from
    the checkpoint. A topic is read from the time `clientId` first subscribed. Without a client ID,
    it is read from the current time and never resumed from a checkpoint.
    """

    def __init__(
        self,
        store: MessageStore,
        options: Options,
        folder: str | None = None,
        schema: StructType | str | None = None,
    ) -> None:
        self.store = store
        self.source = validate_stream_source(options, schema)
        is_temporary = (
            self.source.destination.kind == TOPIC and not self.source.client_id
        )
        super().__init__(
            read_source_messages(store, self.source).drop("sent_at", "properties"),
            None if is_temporary else folder,
        )

    def follow(self) -> StreamingQuery:
        """Start a long-running query that polls for new messages every `readInterval`."""
        return self.start(f"{self.source.idle_ms} milliseconds")

    def excluded(self, coverage: TimeCoverage, batch_id: int) -> DataFrame:
        use_index = self.store.ack_index_pays(
            batch_id, self.source.max_files, self.source.max_bytes
        )
        # Ignore this job's own acks: the ledger covers its previous batches, and a replayed batch must not be empty.
        acks = self.store.acks_of(
            coverage,
            self.source.destination,
            except_writer=self.writer,
            indexed=use_index,
        )
        return filter_acks_for_reader(acks, self.source).select("message_id")

    def _acknowledge(self, processed: DataFrame, batch_id: int) -> None:
        if self.source.acknowledge:
            acks = processed.withColumn(
                "client_id", F.lit(self.source.client_id).cast("string")
            )
            self.store.acknowledge(
                acks, f"{self.writer}.{batch_id}", self.source.destination, self.extent
            )


class Receiver(PendingMessageJob):
    """Calls `handler(envelopes, batch_id)` with the pending text messages of each micro-batch.

    With the `acknowledge` option, a batch is acknowledged after the handler returns, so a failure
    causes no data loss. By default nothing is acknowledged, and a receiver without a checkpoint
    receives the same messages again. Non-text messages are quarantined and left unacknowledged.
    """

    def __init__(
        self,
        store: MessageStore,
        options: Options,
        handler: Handler,
        folder: str | None = None,
        schema: StructType | str | None = None,
    ) -> None:
        super().__init__(store, options, folder, schema)
        self._handler = handler

    def process(self, batch: DataFrame, batch_id: int) -> None:
        text_messages = batch.filter(IS_TEXT)
        run_in_parallel(
            self.spark,
            lambda: self._handler(to_envelope(text_messages), batch_id),
            lambda: self.quarantine.add(batch.filter(IS_NOT_TEXT), NOT_TEXT, batch_id),
        )
        self._acknowledge(text_messages, batch_id)


class TableReceiver(Receiver):
    """A receiver that appends envelopes to its `delivered` table."""

    def __init__(
        self, store: MessageStore, options: Options, folder: str | None = None
    ) -> None:
        super().__init__(
            store,
            options,
            lambda envelopes, batch_id: self.delivered.append(envelopes, batch_id),
            folder,
        )
        self.delivered = self._append_table("delivered", ENVELOPE_SCHEMA)


def queue_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the pending messages of all queues into a table, without acknowledging them."""
    options = {"mqSrcType": "queue", "mqSrcName": WILDCARD}
    return (
        TableReceiver(open_store(spark, data_dir), options, work_dir)
        .catch_up()
        .delivered.read()
    )
