"""Staging for received messages: an inbox that receivers write to, and one spool per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queueframe.broker.ingest import BacklogLimit
from queueframe.storage.batch_marks import BatchMarkers
from queueframe.storage.files import HadoopFileSystem
from queueframe.storage.store import MessageStore


class SpoolManager:
    """Manages numbered batches under `folder`. Receivers never write to a spool, so batches are immutable.

    Once processed, a spool from the current run is deleted. One with files from an earlier run is moved to `kept`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.inbox = MessageStore(spark, f"{folder}/inbox")
        self._spools = f"{folder}/spools"
        self._kept = f"{folder}/kept"
        self._files = HadoopFileSystem(spark, folder)
        self._handled = BatchMarkers(spark, f"{folder}/handled")
        self._oldest = self._next = self._first_own = 0

    def backlog(self, max_bytes: int) -> BacklogLimit:
        """Return a size limit covering all unprocessed messages in the inbox and spools."""
        return BacklogLimit(
            max_bytes, [self.inbox.message_folder, self._files.qualified(self._spools)]
        )

    def resume(self) -> None:
        """Recover the state left by earlier runs. Must be called before any receiver starts."""
        spooled_batch_ids = sorted(map(int, self._files.names(f"{self._spools}/*")))
        self._oldest = self._handled.last_completed() + 1
        self._next = max(
            [self._oldest, *(batch_id + 1 for batch_id in spooled_batch_ids)]
        )
        self.cut()
        self._first_own = self._next
        for batch_id in spooled_batch_ids:
            if batch_id < self._oldest:
                self._release(batch_id)

    def cut(self) -> None:
        """Move the inbox's completed files, if any, into a new batch."""
        if self.inbox.hand_over(self._spool(self._next)):
            self._next += 1

    def waiting(self) -> range:
        """Return the IDs of pending batches, oldest first."""
        return range(self._oldest, self._next)

    def messages(self, batch_id: int) -> DataFrame:
        return self._spool(batch_id).messages()

    def complete(self, batch_id: int) -> None:
        """Mark the oldest pending batch as processed and remove it from the backlog."""
        self._handled.complete(batch_id)
        self._oldest = batch_id + 1
        self._release(batch_id)

    def kept(self) -> list[str]:
        return [
            f"{self._kept}/{name}"
            for name in sorted(self._files.names(f"{self._kept}/*"), key=int)
        ]

    def _spool(self, batch_id: int) -> MessageStore:
        return MessageStore(self.inbox.spark, f"{self._spools}/{batch_id}")

    def _release(self, batch_id: int) -> None:
        if batch_id >= self._first_own:
            self._files.discard(f"{self._spools}/{batch_id}")
        else:
            self._files.move(f"{self._spools}/{batch_id}", f"{self._kept}/{batch_id}")
