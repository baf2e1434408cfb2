"""Stream messages from a live broker to a handler, with recovery from outages."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Mapping
from concurrent.futures import Future, wait
from dataclasses import replace
from functools import partial
from threading import Event
from typing import Self

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from queueframe.broker.client import Broker, BrokerUnavailable, Provider
from queueframe.broker.executors import TaskLost
from queueframe.broker.ingest import IngestLimits, Receivers
from queueframe.broker.listener import Listener, require_spare_core
from queueframe.broker.spools import SpoolManager
from queueframe.destinations import TOPIC
from queueframe.messages import (
    ENVELOPE_SCHEMA,
    IS_NOT_TEXT,
    IS_TEXT,
    to_envelope,
    exclude_messages,
)
from queueframe.options import Options, SourceOptions
from queueframe.plans.extent import TimeCoverage
from queueframe.sources.stream import NOT_DURABLE_WARNING
from queueframe.storage.append_table import AppendTable
from queueframe.storage.compaction import TARGET_FILE_BYTES, CompactionResult
from queueframe.storage.quarantine import NOT_TEXT, Quarantine
from queueframe.storage.workspace import cached, run_in_background, run_in_parallel
from queueframe.streaming.ledger import Ledger
from queueframe.streaming.receiver import Handler

log = logging.getLogger(__name__)

# Maximum chunks per receiver in one poll, so that continuous traffic does not starve the handler.
CHUNKS_PER_POLL = 20
# Sliding window in which lost receiver tasks count towards the restart limit.
_TASK_LOSS_WINDOW_SECONDS = 300
DELIVERY_SCHEMA = f"{ENVELOPE_SCHEMA}, enqueued_at timestamp"


class LiveReceiver:
    """Streams a live queue or subscription and calls `handler(envelopes, batch_id)` with its text messages.

    Receivers persist messages under `folder` before acknowledging them, if the `acknowledge` option is enabled.
    Each read times out after `readInterval`. Stored messages are grouped into batches and deduplicated against earlier
    batches, so broker redeliveries are dropped. Non-text messages go to `quarantine`. A batch is replayed until it
    succeeds. Its files are then released, so the handler must not retain the DataFrame.

    With `stay_connected`, the receivers run as a long-lived job and occupy one core each. This is the default except
    for an acknowledged queue, which can reconnect for each batch without data loss and can therefore use every core. A
    subscriber without a `clientId` misses only the messages published while it is stopped or disconnected.

    The handler keeps running during a source outage. It is retried if it raises `ConnectionError` or finds a broker
    unavailable, and the receivers pause once the backlog of message bodies exceeds `maxUnhandledBytes`.

    Spark retries a lost receiver task only a few times over its lifetime. After that all receivers are restarted, up
    to `limits.reconnects` times in five minutes. The limit stops crash loops, such as a client killing its process.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Options,
        providers: Mapping[str, Provider],
        handler: Handler,
        folder: str,
        receivers: int | None = None,
        limits: IngestLimits = IngestLimits(),
        stay_connected: bool = False,
    ) -> None:
        self._source = SourceOptions.for_stream(source)
        broker = Broker.from_options(source, providers)
        is_topic = self._source.destination.kind == TOPIC
        num_cores = spark.sparkContext.defaultParallelism
        if not self._source.idle_ms:
            raise ValueError(
                "Receivers need a readInterval above 0 to notice that they are stopped"
            )
        self._stays_connected = (
            stay_connected or is_topic or not self._source.acknowledge
        )
        if self._stays_connected:
            receivers = receivers or (1 if is_topic else max(num_cores // 2, 1))
            require_spare_core(spark, receivers)
        if is_topic and not self._source.client_id:
            log.warning(NOT_DURABLE_WARNING)
        self.quarantine = Quarantine(spark, f"{folder}/quarantine")
        self._spark = spark
        self._handler = handler
        self._folder = folder
        self._backoff = limits.backoff
        self._spools = SpoolManager(spark, folder)
        self._ledger = Ledger(
            spark, f"{folder}/seen", "message_id string", "enqueued_at"
        )
        max_bytes = self._source.max_unhandled_bytes
        backlog_limit = None if max_bytes is None else self._spools.backlog(max_bytes)
        limits = replace(
            limits,
            max_chunks=(
                None if self._stays_connected else limits.max_chunks or CHUNKS_PER_POLL
            ),
        )
        self._receivers = Receivers(
            self._spools.inbox,
            self._source,
            broker,
            receivers or num_cores,
            limits,
            backlog_limit,
        )
        self._stopping, self._running = Event(), None
        self._lost_at = []
        self._most_losses = limits.reconnects
        # Every message stored before this monotonic time has been processed.
        self._handled_until = -math.inf

    def run(self, until_idle: bool = False) -> None:
        """Process messages until `stop` is called or, with `until_idle`, the source is idle and the backlog empty."""
        self._stopping.clear()
        self._run(until_idle)

    def start(self, until_idle: bool = False) -> Future:
        """Stop any previous run, then run in the background. The returned future holds any fatal exception."""
        if self._running:
            self.stop(wait_for_end=False)
            wait([self._running])
        self._stopping.clear()
        self._running = run_in_background(partial(self._run, until_idle))
        return self._running

    def stop(self, wait_for_end: bool = True) -> None:
        """Close every client, and handle what they have stored. If the target is down, that waits for the next run."""
        self._stopping.set()
        if wait_for_end and self._running:
            self._running.result()

    def __enter__(self) -> Self:
        self.start()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.stop()

    def wait_until_handled(self) -> None:
        """Block until the background run has processed all messages stored so far, or ends. Re-raise its exception."""
        requested_at = time.monotonic()
        while self._running and self._handled_until < requested_at:
            if wait([self._running], 0.05).done:
                return self._running.result()

    def handled_spools(self) -> list[str]:
        """List processed spools that an earlier run received. They are never read again and are safe to delete."""
        return self._spools.kept()

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
        """Compact the small files in the ledger of seen message IDs. Safe to call while the receiver is running."""
        return self._ledger.compact(file_bytes)

    def superseded(self) -> list[str]:
        """List the paths replaced by `compact`. Delete them only after the current batch has finished."""
        return self._ledger.superseded()

    def _run(self, until_idle: bool) -> None:
        self._spools.resume()
        if self._stays_connected:
            with Listener(
                self._spark, self._receivers, f"{self._folder}/stopped", until_idle
            ) as listener:
                self._follow(
                    partial(listener.poll, self._source.idle_ms / 1000), until_idle
                )
        else:
            self._follow(lambda: self._receivers.run(self._spark) > 0, until_idle)
        self._spools.cut()
        self._handle_waiting()

    def _follow(self, poll: Callable[[], bool], until_idle: bool) -> None:
        consecutive_failures = 0
        while not self._stopping.is_set():
            may_have_more = _try_broker_call(
                "source broker", partial(self._despite_losses, poll)
            )
            batch_cutoff = time.monotonic()
            self._spools.cut()
            # If a batch is pending, the receivers may have stopped due to backpressure rather than an idle source.
            is_idle = may_have_more is False and not self._spools.waiting()
            if all_handled := self._handle_waiting():
                self._handled_until = batch_cutoff
            if until_idle and is_idle:
                return
            consecutive_failures = (
                0
                if all_handled and may_have_more is not None
                else consecutive_failures + 1
            )
            if consecutive_failures:
                self._stopping.wait(self._backoff.seconds(consecutive_failures))

    def _despite_losses(self, poll: Callable[[], bool]) -> bool:
        try:
            return poll()
        except TaskLost:
            now = time.monotonic()
            self._lost_at = [
                *(
                    lost_at
                    for lost_at in self._lost_at
                    if now - lost_at < _TASK_LOSS_WINDOW_SECONDS
                ),
                now,
            ]
            if len(self._lost_at) > self._most_losses:
                raise
            log.warning("A receiver's executor was lost; starting the receivers again")
            return True

    def _handle_waiting(self) -> bool:
        """Process pending batches in order. Return False if a target outage interrupts processing."""
        return all(
            _try_broker_call("target", partial(self._handle, batch_id))
            for batch_id in self._spools.waiting()
        )

    def _handle(self, batch_id: int) -> bool:
        batch_df = self._spools.messages(batch_id).drop("sent_at", "properties")
        coverage = TimeCoverage(batch_df)
        seen_ids_df = coverage.narrow(
            self._ledger.before(batch_id, coverage).select("message_id")
        )
        with cached(exclude_messages(batch_df, seen_ids_df)) as new_messages_df:
            run_in_parallel(
                self._spark,
                lambda: self._handler(
                    self._as_delivered(new_messages_df.filter(IS_TEXT)), batch_id
                ),
                lambda: self.quarantine.add(
                    new_messages_df.filter(IS_NOT_TEXT), NOT_TEXT, batch_id
                ),
                lambda: self._ledger.record(new_messages_df, batch_id, coverage),
            )
        self._spools.complete(batch_id)
        return True

    def _as_delivered(self, messages_df: DataFrame) -> DataFrame:
        return to_envelope(messages_df)


class LiveTableReceiver(LiveReceiver):
    """A live receiver that appends each message's envelope and `enqueued_at` once to the `delivered` table."""

    def __init__(
        self,
        spark: SparkSession,
        source: Options,
        providers: Mapping[str, Provider],
        folder: str,
        receivers: int | None = None,
        limits: IngestLimits = IngestLimits(),
        stay_connected: bool = False,
    ) -> None:
        self.delivered = AppendTable(spark, f"{folder}/delivered", DELIVERY_SCHEMA)
        handler = self.delivered.append_if_any
        super().__init__(
            spark, source, providers, handler, folder, receivers, limits, stay_connected
        )

    def _as_delivered(self, messages_df: DataFrame) -> DataFrame:
        return to_envelope(messages_df, "enqueued_at")


def _try_broker_call(endpoint_name: str, operation: Callable[[], bool]) -> bool | None:
    """Return the result of `operation`, or log a warning and return None if the endpoint is unavailable."""
    try:
        return operation()
    except (BrokerUnavailable, ConnectionError, PySparkException) as exc:
        if isinstance(exc, PySparkException) and not BrokerUnavailable.caused(exc):
            raise
        log.warning("The %s is unavailable; trying again", endpoint_name)
        return None
