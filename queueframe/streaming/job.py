"""Base classes for streaming jobs, providing checkpointing, table storage and message deduplication."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from queueframe.messages import exclude_messages
from queueframe.plans.extent import TimeCoverage
from queueframe.storage.append_table import AppendTable
from queueframe.storage.compaction import TARGET_FILE_BYTES, CompactionResult
from queueframe.storage.files import HadoopFileSystem
from queueframe.storage.merge_table import MergeTable
from queueframe.storage.quarantine import Quarantine
from queueframe.storage.workspace import (
    cached,
    empty_frame,
    run_in_parallel,
    new_scratch_path,
)
from queueframe.streaming.ledger import Ledger


class StreamJob(ABC):
    """A `foreachBatch` job that resumes from its checkpoint when restarted with the same `folder`.

    Spark replays the last batch after a failure, so `process` must key its writes by batch ID to be idempotent.
    """

    def __init__(
        self, stream: DataFrame, folder: str | None = None, output_mode: str = "append"
    ) -> None:
        self.spark = stream.sparkSession
        self.folder = folder or new_scratch_path(self.spark, type(self).__name__)
        self._stream = stream
        self._output_mode = output_mode
        self._position = f"{self.folder}/position"
        self._ledgers: list[Ledger] = []
        self._merge_tables: list[MergeTable] = []

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as "10 seconds", or with `availableNow` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._stream.writeStream.outputMode(self._output_mode).trigger(
            **trigger
        )
        return (
            writer.foreachBatch(self._on_batch)
            .option("checkpointLocation", self._position)
            .start()
        )

    def catch_up(self) -> Self:
        """Process all currently available data, then stop."""
        self.start().awaitTermination()
        return self

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
        """Compact the small files in the job's ledgers. Safe while the job is running."""
        return CompactionResult(
            *map(
                sum,
                zip(
                    *(ledger.compact(file_bytes) for ledger in self._ledgers),
                    strict=True,
                ),
            )
        )

    def superseded(self) -> list[str]:
        """Return superseded ledger and merge table paths. Delete them only after in-flight reads finish."""
        return [
            path
            for table in (*self._ledgers, *self._merge_tables)
            for path in table.superseded()
        ]

    @cached_property
    def writer(self) -> str:
        """The running job's writer name in a store: the query ID from its checkpoint metadata."""
        return json.loads(
            HadoopFileSystem(self.spark, self._position).read_text(
                f"{self._position}/metadata"
            )
        )["id"]

    @cached_property
    def quarantine(self) -> Quarantine:
        """The quarantine table for messages rejected by this job."""
        return Quarantine(self.spark, f"{self.folder}/quarantine")

    def _append_table(
        self, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema, partition_by)

    def _merge_table(
        self, name: str, schema: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> MergeTable:
        self._merge_tables.append(
            MergeTable(self.spark, f"{self.folder}/{name}", schema, merge_fn)
        )
        return self._merge_tables[-1]

    def _ledger(self, name: str, schema: str, time_column: str) -> Ledger:
        self._ledgers.append(
            Ledger(self.spark, f"{self.folder}/{name}", schema, time_column)
        )
        return self._ledgers[-1]

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)


class MessageJob(StreamJob):
    """A job that deduplicates messages before calling `process`, however late the duplicates arrive.

    A watermark would drop late messages, and `dropDuplicates` without one would keep every ID in
    the state store indefinitely, so IDs are recorded in a `Ledger` instead. Duplicates share the same
    `enqueued_at`, so each batch is checked only against IDs in its own time range.
    """

    # Columns stored in the ledger for each message, in addition to `enqueued_at`.
    ledger_schema = "message_id string"

    def __init__(self, messages: DataFrame, folder: str | None = None) -> None:
        super().__init__(messages, folder)
        self.ledger = self._ledger("seen", self.ledger_schema, "enqueued_at")
        # Arrival time coverage of the current batch.
        self.extent: TimeCoverage | None = None

    def excluded(self, coverage: TimeCoverage, batch_id: int) -> DataFrame:
        """Return the `message_id`s to exclude from a batch, in addition to those already seen."""
        return empty_frame(self.spark, "message_id string")

    def refine(self, messages: DataFrame) -> DataFrame:
        """Parse or filter a batch's new messages before they are cached for `process`."""
        return messages

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        coverage = self.extent = TimeCoverage(batch)
        skip_ids = self.excluded(coverage, batch_id)
        if batch_id > 0:
            skip_ids = skip_ids.union(
                coverage.narrow(
                    self.ledger.before(batch_id, coverage).select("message_id")
                )
            )
        with cached(self.refine(exclude_messages(batch, skip_ids))) as new_messages:
            # The first batch skips the ledger lookup, so it has not needed to compute its time coverage.
            update_ledger = partial(
                self.ledger.record,
                new_messages,
                batch_id,
                coverage if batch_id > 0 else None,
            )
            run_in_parallel(
                self.spark, partial(self.process, new_messages, batch_id), update_ledger
            )
