"""Ingest messages from a live broker into a message store."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from queueframe.broker.chunks import Chunk
from queueframe.broker.client import (
    Backoff,
    Broker,
    BrokerUnavailable,
    Client,
    Provider,
)
from queueframe.broker.executors import (
    exists,
    resolve_filesystem,
    mark,
    require_shared_storage,
    sum_over_tasks,
)
from queueframe.destinations import TOPIC, folder_name
from queueframe.messages import MESSAGE_SCHEMA
from queueframe.options import Options, SourceOptions
from queueframe.sources.scan import read_queue
from queueframe.storage.quarantine import Quarantine
from queueframe.storage.store import SEALED_MARKER, MessageStore

log = logging.getLogger(__name__)

# Flush interval for a chunk under steady traffic. The source's idle timeout is used instead if it is longer.
_FILL_TIMEOUT_MS = 1000


@dataclass(frozen=True)
class IngestLimits:
    """Per-receiver limits on chunk size and chunk count, plus the reconnect policy.

    A chunk is flushed once it holds `chunk_messages` messages or uses `chunk_bytes` of memory.
    """

    chunk_messages: int = 50_000
    max_chunks: int | None = None
    reconnects: int = 3
    backoff: Backoff = Backoff()
    chunk_bytes: int = 16 << 20


@dataclass(frozen=True)
class StopSignal:
    """A stop marker at the fully qualified `path`. Receivers also stop on failure, or when idle if `at_silence`."""

    path: str
    at_silence: bool = False


@dataclass(frozen=True)
class BacklogLimit:
    """A limit on the total UTF-8 size of the message bodies stored under the fully qualified `folders`.

    Each file name encodes its byte count, so any task can compute the total and no state is needed across restarts.
    Files move from earlier folders to later ones, so a file moved during listing is double-counted rather than missed.
    """

    max_bytes: int
    folders: Sequence[str]

    def is_full(self) -> bool:
        return sum(map(self._bytes_under, self.folders)) > self.max_bytes

    @staticmethod
    def _bytes_under(uri: str) -> int:
        fs, folder = resolve_filesystem(uri)
        entries = fs.get_file_info(
            FileSelector(folder, allow_not_found=True, recursive=True)
        )
        # Skip hidden files: they are still being written, or were orphaned by a lost executor and will never be read.
        filenames = (
            info.base_name
            for info in entries
            if info.extension == "parquet" and info.base_name[0] != "."
        )
        return sum(int(name.split(".")[-2]) for name in filenames)


class Receivers:
    """Parallel tasks that each hold one connection to a source and append the received messages to a store.

    A message can only be acknowledged on the connection that received it, so each task writes its own chunks and
    acknowledges each one after writing it. A failure between the two steps stores the chunk twice, and readers
    deduplicate the messages.

    Receivers apply backpressure by not fetching while the `backlog` is full. A chunk is flushed once it exceeds its
    receiver's share of the limit, so the backlog stays within twice the limit plus one message per receiver.
    """

    def __init__(
        self,
        store: MessageStore,
        source: SourceOptions,
        broker: Broker,
        count: int,
        limits: IngestLimits = IngestLimits(),
        backlog: BacklogLimit | None = None,
    ) -> None:
        if min(limits.chunk_messages, limits.chunk_bytes) < 1:
            raise ValueError(
                "A chunk needs room for a message: chunk_messages and chunk_bytes must be at least 1"
            )
        if limits.max_chunks is not None and not source.acknowledge:
            raise ValueError(
                "A snapshot that does not acknowledge cannot be continued, so it takes no max_chunks"
            )
        require_shared_storage(store.spark, store.message_folder)
        self.count = count
        self._source = source
        self._broker = broker
        self._limits = limits
        self._backlog = backlog
        self._table = store.message_folder
        self._part = uuid.uuid4().hex
        self._schema = to_arrow_schema(StructType.fromDDL(MESSAGE_SCHEMA))

    def run(self, spark: SparkSession, stop: StopSignal | None = None) -> int:
        """Receive until the source is idle or the backlog is full, and return the number of messages stored.

        With `stop`, receivers stay connected in both cases. Once the signal is set, each flushes its current chunk
        and exits. A failing receiver sets the signal to stop the others.
        """
        return sum_over_tasks(
            spark, self.count, partial(self._receive_or_stop_all, stop=stop)
        )

    def _receive_or_stop_all(self, task: int, stop: StopSignal | None) -> int:
        try:
            return self._receive(task, stop)
        except Exception:
            if stop:
                mark(stop.path)
            raise

    def _receive(self, task: int, stop: StopSignal | None) -> int:
        num_stored = num_chunks = consecutive_failures = 0
        while True:
            try:
                with self._broker.connect(task) as client:
                    while num_chunks != self._limits.max_chunks and not (
                        stop and exists(stop.path)
                    ):
                        if self._backlog and self._backlog.is_full():
                            if not stop:
                                break
                            time.sleep(self._source.idle_ms / 1000)
                            continue
                        chunk = Chunk(
                            self._schema,
                            self._limits.chunk_messages,
                            self._limits.chunk_bytes,
                        )
                        try:
                            is_idle = self._fill(chunk, client)
                        finally:
                            # Flush even on an outage: a subscriber without a client id gets no redelivery.
                            self._store(chunk)
                            num_stored += len(chunk)
                            chunk.release()
                        if chunk:
                            if self._source.acknowledge:
                                client.acknowledge()
                                # Only acknowledged chunks count as progress; the rest are redelivered after an outage.
                                consecutive_failures = 0
                            num_chunks += 1
                        if is_idle:
                            if not stop or stop.at_silence:
                                break
                            consecutive_failures = 0
                return num_stored
            except BrokerUnavailable:
                consecutive_failures += 1
                if consecutive_failures > self._limits.reconnects:
                    raise
                time.sleep(self._limits.backoff.seconds(consecutive_failures))

    def _fill(self, chunk: Chunk, client: Client) -> bool:
        """Fetch messages until the chunk is ready to flush, and return whether the source is idle."""
        return (
            self._fill_singly(chunk, client)
            if self._backlog
            else self._fill_in_pieces(chunk, client)
        )

    def _fill_in_pieces(self, chunk: Chunk, client: Client) -> bool:
        uri = self._source.destination.uri
        idle_ms = self._source.idle_ms
        timeout_ms = idle_ms
        deadline = time.monotonic() + max(idle_ms, _FILL_TIMEOUT_MS) / 1000
        while batch_size := chunk.wanted():
            if not (batch := client.receive(uri, batch_size, timeout_ms)):
                return timeout_ms == idle_ms
            chunk.add(batch)
            if len(batch) < batch_size or time.monotonic() > deadline:
                break
            # A timeout of 0 blocks indefinitely, so use a finite one once messages are buffered.
            timeout_ms = idle_ms or _FILL_TIMEOUT_MS
        return False

    def _fill_singly(self, chunk: Chunk, client: Client) -> bool:
        """Fetch one message at a time to enforce the backlog limit, since sizes are unknown until received."""
        uri = self._source.destination.uri
        idle_ms = self._source.idle_ms
        batch = []
        remaining_bytes = self._backlog.max_bytes // self.count
        deadline = time.monotonic() + idle_ms / 1000
        try:
            while batch_size := chunk.wanted():
                if not (received := client.receive(uri, 1, idle_ms)):
                    return not (batch or chunk)
                batch.extend(received)
                remaining_bytes -= len((received[0].get("content") or "").encode())
                if remaining_bytes < 0 or time.monotonic() > deadline:
                    break
                if len(batch) >= batch_size:
                    full_batch, batch = batch, []
                    chunk.add(full_batch)
            return False
        finally:
            if batch:
                chunk.add(batch)

    def _store(self, chunk: Chunk) -> None:
        if not chunk:
            return
        fs, table_path = resolve_filesystem(self._table)
        for destination, rows in chunk.by_destination():
            partition_dir = (
                f"{table_path}/destination={folder_name(destination)}/part={self._part}"
            )
            filename = f"{uuid.uuid4().hex}.{pc.sum(pc.binary_length(rows['content']), min_count=0)}.parquet"
            fs.create_dir(partition_dir)
            # Write to a hidden file and rename it. Readers skip hidden files, so they never see a partial write.
            pq.write_table(rows, f"{partition_dir}/.{filename}", filesystem=fs)
            fs.move(f"{partition_dir}/.{filename}", f"{partition_dir}/{filename}")
        # Check after writing: if the store is not sealed yet, any later seal operation will see these files.
        if exists(f"{self._table}/{SEALED_MARKER}"):
            raise RuntimeError("The store has been sealed; the broker keeps this chunk")


def ingest(
    store: MessageStore,
    options: Options,
    providers: Mapping[str, Provider],
    receivers: int | None = None,
    limits: IngestLimits = IngestLimits(),
) -> int:
    """Receive in parallel until the source has been idle for `receiver.timeout`; return the number stored.

    Each chunk is acknowledged once it is stored. With the option `acknowledge` set to false, the store
    gets a snapshot and the broker keeps its messages.

    By default a queue gets one receiver per core. A topic gets one, because a broker gives each
    connection its own copy unless the client sets up a shared subscription.
    """
    source = SourceOptions.for_broker(options)
    broker = Broker.from_options(options, providers)
    receivers = receivers or (
        1
        if source.destination.kind == TOPIC
        else store.spark.sparkContext.defaultParallelism
    )
    return Receivers(store, source, broker, receivers, limits).run(store.spark)


def read_live_queue(
    spark: SparkSession,
    options: Options,
    providers: Mapping[str, Provider],
    receivers: int | None = None,
    quarantine: Quarantine | None = None,
    folder: str | None = None,
) -> DataFrame:
    """The text messages of a live queue in the envelope, received until it has been silent for `receiver.timeout`.

    The broker keeps its messages unless the option `acknowledge` is true. They are landed in `folder`, by default a
    new one in the shared folder that is named in the log, so the frame gives the same rows however often it is read.
    Other body kinds are set aside in `quarantine`, by default the one in that folder.
    """
    source = SourceOptions.for_batch(options)
    store = MessageStore(spark, folder)
    # Warn when the only copy of the consumed messages goes to an auto-generated folder, so the user can find it.
    level = logging.WARNING if source.acknowledge and folder is None else logging.INFO
    log.log(level, "Landing %s in %s", source.destination.uri, store.root)
    ingest(store, {**options, "acknowledge": source.acknowledge}, providers, receivers)
    quarantine = quarantine or Quarantine(spark, f"{store.root}/quarantine")
    return read_queue(store, {"queue": source.destination.name}, quarantine=quarantine)
