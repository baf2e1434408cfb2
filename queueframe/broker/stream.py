"""Expose a live queue or subscription as a standard streaming DataFrame."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import Future
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)
from pyspark.sql.types import StructType

from queueframe.broker.client import Provider
from queueframe.broker.ingest import IngestLimits
from queueframe.broker.receiver import DELIVERY_SCHEMA, LiveTableReceiver
from queueframe.messages import ENVELOPE_COLUMNS
from queueframe.options import Options
from queueframe.sources.stream import validate_stream_source
from queueframe.storage.append_table import AppendTable
from queueframe.storage.file_stream import stream_files
from queueframe.storage.workspace import new_scratch_path

_BOUNDED_TRIGGERS = ("AvailableNowTrigger", "OneTimeTrigger")


class LiveStream(StreamingQueryListener):
    """Streams a live source's deduplicated text messages as `frame`, for use with any Spark operator or sink.

    The `receiver` connects when a query on `frame` starts, and closes all clients when the last such query stops or
    fails. It filters out duplicates and non-text messages and appends the rest to a table under `folder`. `frame` is
    a plain file stream over that table, so it is stateless, replayable and never drops late data. A query restarted
    with the same folder and checkpoint resumes where it stopped. A query with an `availableNow` or `once` trigger
    starts after the receiver has read the source until it first goes idle.

    Outages are retried. Any other receiver error fails the queries, which then need a new stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Options,
        providers: Mapping[str, Provider],
        schema: StructType | str | None = None,
        with_arrival: bool = False,
        folder: str | None = None,
        receivers: int | None = None,
        limits: IngestLimits = IngestLimits(),
    ) -> None:
        source = validate_stream_source(options, schema)
        self.folder = folder or new_scratch_path(spark, "live-stream")
        self.receiver = LiveTableReceiver(
            spark,
            options,
            providers,
            self.folder,
            receivers,
            limits,
            stay_connected=True,
        )
        self._session = spark
        self._name = f"live_{uuid.uuid4().hex}"
        self._readers, self._readers_lock = set(), Lock()
        self._failures = AppendTable(spark, f"{self.folder}/failures", "failure string")
        path_glob = f"{self.folder}/{{delivered,failures}}/part=*"
        file_schema = f"{DELIVERY_SCHEMA}, failure string"
        df = stream_files(
            spark,
            path_glob,
            file_schema,
            source.max_files,
            source.max_bytes,
            nested=True,
        )
        is_own_failure = F.col("failure").startswith(self._name)
        df = df.filter(
            F.when(is_own_failure, F.raise_error(F.col("failure"))).otherwise(
                F.col("failure").isNull()
            )
        )
        self.frame = df.select(
            *ENVELOPE_COLUMNS, *(["enqueued_at"] if with_arrival else [])
        ).alias(self._name)
        spark.streams.addListener(self)

    def close(self) -> None:
        """Remove the query listener and block until all clients are closed."""
        self._session.streams.removeListener(self)
        self.receiver.stop()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.close()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        # Until the first batch completes, a query's sources and trigger are only available from its JVM execution.
        query = self._session.streams.get(str(event.id))
        execution = query and query._jsq.streamingQuery()
        if not execution or self._name not in execution.analyzedPlan().toString():
            return
        is_bounded = execution.trigger().toString() in _BOUNDED_TRIGGERS
        with self._readers_lock:
            if not self._readers:
                receiver_future = self.receiver.start(until_idle=is_bounded)
                if is_bounded:
                    self._pass_on_failure(receiver_future)
                else:
                    receiver_future.add_done_callback(self._pass_on_failure)
            if not is_bounded:
                self._readers.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Ignore progress events, since queries read the receiver's output at their own pace."""

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId in self._readers:
            with self._readers_lock:
                self._readers.remove(event.runId)
                if not self._readers:
                    self.receiver.stop(wait_for_end=False)

    def _pass_on_failure(self, receiver_future: Future) -> None:
        """Wait for the receiver to finish, and propagate any failure by appending a row that makes `frame` raise."""
        if exc := receiver_future.exception():
            failure_col = F.lit(f"{self._name} has stopped receiving: {exc}").alias(
                "failure"
            )
            self._failures.append(
                self._session.range(0, 1, numPartitions=1).select(failure_col)
            )


def read_live_stream(
    spark: SparkSession,
    options: Options,
    providers: Mapping[str, Provider],
    schema: StructType | str | None = None,
    with_arrival: bool = False,
    folder: str | None = None,
    receivers: int | None = None,
) -> DataFrame:
    """Return a `LiveStream` DataFrame of envelopes, plus `enqueued_at` if `with_arrival`. Rejects a custom `schema`."""
    return LiveStream(
        spark, options, providers, schema, with_arrival, folder, receivers
    ).frame
