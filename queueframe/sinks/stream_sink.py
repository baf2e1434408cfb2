"""Streaming sinks that publish every row of every micro-batch exactly once."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from queueframe.destinations import DEFAULT_TOPIC, NO_TARGET_PREDICATE, target_uri
from queueframe.functions.row_text import to_message_bodies, row_text
from queueframe.options import Options, sink_destination
from queueframe.sources.tables import stream_table
from queueframe.storage.store import MessageStore
from queueframe.storage.workspace import new_scratch_path
from queueframe.streaming.job import StreamJob
from queueframe.streaming.preview import log_batch

log = logging.getLogger(__name__)


class StreamPublisher(StreamJob):
    """Publishes a stream to the destination in the `topic` option, falling back to `queue`, then the default topic.

    All rows that Spark emits under `output_mode` are appended, and `partition_by` is ignored,
    because destinations support neither updates nor partitions. Replays are detected by checkpoint
    rather than by client id, since a new checkpoint restarts batch ids at 0.
    If `preview` is set, each batch is also logged.
    """

    def __init__(
        self,
        df: DataFrame,
        store: MessageStore,
        options: Options,
        folder: str | None = None,
        output_mode: str = "append",
        partition_by: Sequence[str] = (),
        preview: bool = False,
    ) -> None:
        super().__init__(df, folder, output_mode)
        self.store = store
        self.destination = sink_destination(options)
        self._preview = preview
        if partition_by:
            log.info("A destination has no partitions; ignoring %s", list(partition_by))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._preview:
            log_batch(batch, batch_id)
        if not self.store.send(
            to_message_bodies(batch), self.destination, self.writer, batch_id
        ):
            force_state_commit(batch)


class RoutingPublisher(StreamJob):
    """Routes each row to the destination given by its `to_topic` and `to_queue` columns.

    Precedence is the same as in `StreamPublisher`. The message body is the remaining columns serialized as text.
    """

    def __init__(
        self, df: DataFrame, store: MessageStore, folder: str | None = None
    ) -> None:
        body = row_text(
            df, *(name for name in df.columns if name not in ("to_topic", "to_queue"))
        )
        routed = df.select(
            body.alias("content"), target_uri().alias("queue"), "to_topic", "to_queue"
        )
        super().__init__(routed, folder)
        self.store = store

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not batch.filter(NO_TARGET_PREDICATE).isEmpty():
            log.warning(
                "Batch %d has rows that name no destination; they go to the topic %r",
                batch_id,
                DEFAULT_TOPIC,
            )
        if not self.store.send(batch, writer=self.writer, batch_id=batch_id):
            force_state_commit(batch)


def force_state_commit(batch: DataFrame) -> None:
    """Evaluate a skipped batch with a no-op write so that the stream's stateful operators commit their state."""
    batch.write.format("noop").mode("append").save()


def destination_routing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream each outbox row to its destination and return the messages from all destinations."""
    folder = work_dir or new_scratch_path(spark, "destination-routing")
    store = MessageStore(spark, f"{folder}/store")
    outbox = stream_table(spark, data_dir, "outbox").select(
        "outbox_id", "event_type", "to_topic", "to_queue"
    )
    RoutingPublisher(outbox, store, folder).catch_up()
    return store.messages().select("content", "queue")
