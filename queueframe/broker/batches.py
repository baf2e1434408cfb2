"""Resumable delivery of numbered batches to a live broker."""

from __future__ import annotations

import logging

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from queueframe.broker.client import Broker
from queueframe.broker.executors import (
    exists,
    resolve_filesystem,
    mark,
    require_shared_storage,
    sum_over_tasks,
)
from queueframe.destinations import Destination
from queueframe.functions.row_text import to_message_bodies
from queueframe.storage.batch_marks import BatchMarkers
from queueframe.storage.files import HadoopFileSystem
from queueframe.storage.workspace import save_once
from queueframe.streaming.preview import log_batch, log_bodies

log = logging.getLogger(__name__)

_READ_BATCH_SIZE = 1024
# Without a buffer, Arrow loads an entire row group before decoding the first message body.
_BUFFER_BYTES = 1 << 20


class BatchSender:
    """Sends batches for one writer, tracking its last completed batch and any partial progress in `folder`.

    Each batch is first staged in `folder` as message bodies. Each staged file is a numbered part, sent in order by one
    task over one connection whose `task` is the part number. The task marks the part as finished after the client
    closes. A retried batch is sent from the staged files, ignoring the rows passed in and skipping finished parts.
    Delivery is at-least-once: the broker shares no transaction with Spark, so an interrupted part is resent in full.

    By default there is one part per input partition. Set `parts` to repartition into that many of nearly equal size.
    """

    def __init__(
        self,
        spark: SparkSession,
        broker: Broker,
        destination: Destination,
        folder: str,
        parts: int | None = None,
        preview: bool = True,
    ) -> None:
        self._spark = spark
        self._broker = broker
        self._uri = destination.uri
        self._parts, self._preview = parts, preview
        self._files = HadoopFileSystem(spark, folder)
        self._marks = BatchMarkers(spark, folder)
        self._batches = self._files.qualified(f"{folder}/batches")
        require_shared_storage(spark, self._batches)

    def is_new(self, batch_id: int) -> bool:
        """Return whether the batch is neither completed nor staged, meaning `send` would evaluate its rows."""
        return batch_id > self._marks.last_completed() and not self._files.exists(
            f"{self._batches}/{batch_id}"
        )

    def send(self, df: DataFrame, batch_id: int) -> bool:
        """Log a batch and send it unless it or a later batch has already completed. Return True if sent.

        If a part fails, the other parts finish before the error is raised, and the batch remains incomplete.
        """
        if batch_id <= (last_id := self._marks.last_completed()):
            if self._preview:
                log_batch(df, batch_id)
            log.info(
                "Batch %d is skipped, since batch %d has been completed",
                batch_id,
                last_id,
            )
            return False
        staging_dir = f"{self._batches}/{batch_id}"
        is_first_attempt = self.is_new(batch_id)
        bodies = (
            to_message_bodies(df).repartition(self._parts)
            if self._parts
            else to_message_bodies(df)
        )
        save_once(self._spark, staging_dir, bodies.write.parquet)
        if self._preview:
            log_bodies(
                self._spark.read.schema(bodies.schema).parquet(staging_dir), batch_id
            )
        self._send_unfinished(staging_dir)
        self._marks.complete(batch_id)
        if is_first_attempt:
            self._files.discard(staging_dir)
        return True

    def superseded(self) -> list[str]:
        """Return staging folders left by retried batches. They are never read again; cleanup is up to the caller."""
        last_id = self._marks.last_completed()
        return [
            f"{self._batches}/{n}"
            for n in self._files.names(f"{self._batches}/[0-9]*")
            if int(n) <= last_id
        ]

    def _send_unfinished(self, staging_dir: str) -> None:
        finished = set(map(int, self._files.names(f"{staging_dir}/_finished/*")))
        parts = enumerate(sorted(self._files.names(f"{staging_dir}/*.parquet")))
        broker = self._broker
        uri = self._uri
        pending = [part for part in parts if part[0] not in finished]
        sum_over_tasks(
            self._spark,
            len(pending),
            lambda i: _send_part_file(broker, uri, staging_dir, *pending[i]),
        )


def _send_part_file(
    broker: Broker, uri: str, staging_dir: str, part_number: int, filename: str
) -> int:
    fs, folder = resolve_filesystem(staging_dir)
    finished_marker = f"{staging_dir}/_finished/{part_number}"
    with pq.ParquetFile(
        f"{folder}/{filename}",
        filesystem=fs,
        buffer_size=_BUFFER_BYTES,
        pre_buffer=False,
    ) as part:
        # An earlier task attempt may have finished this part before its executor was lost.
        if not part.metadata.num_rows or exists(finished_marker):
            return 0
        with broker.connect(part_number) as client:
            for batch in part.iter_batches(_READ_BATCH_SIZE):
                for body in batch["content"].to_pylist():
                    client.send(uri, body)
        mark(finished_marker)
        return part.metadata.num_rows
