"""Batch queue consumers that persist pending messages, process them, then acknowledge them."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import folder_name
from queueframe.messages import (
    IS_NOT_TEXT,
    IS_TEXT,
    MESSAGE_SCHEMA,
    to_envelope,
    exclude_messages,
)
from queueframe.options import Options, SourceOptions
from queueframe.plans.unions import union_all
from queueframe.sources.tables import open_store
from queueframe.storage.append_table import AppendTable
from queueframe.storage.quarantine import NOT_TEXT, Quarantine
from queueframe.storage.store import MessageStore
from queueframe.storage.workspace import run_in_parallel, new_scratch_path

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    "queue string, received bigint, failed boolean, acknowledged bigint, error string"
)


@dataclass(frozen=True)
class Share:
    """The shard of a queue assigned to consumer `number` (1-based) out of `readers` consumers.

    Messages are hash-partitioned by id. Shards are disjoint and cover the queue, so consumers need no locking.
    """

    number: int = 1
    readers: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.number <= self.readers:
            raise ValueError(f"There is no reader {self.number} among {self.readers}")

    def holds(self) -> Column:
        return (
            F.lit(True)
            if self.readers == 1
            else _assign_consumer_number(self.readers) == self.number
        )


class QueueConsumer:
    """Batch consumer that reads and acknowledges messages from the configured queue or queues.

    Each run first snapshots the pending messages to the consumer's folder. The handler and the
    acknowledgements both use that snapshot, so exactly the processed messages are acknowledged,
    even if more arrive in the meantime or the run is retried. Non-text messages are quarantined
    and remain unacknowledged.
    """

    def __init__(
        self,
        store: MessageStore,
        options: Options,
        folder: str | None = None,
        shard: Share = Share(),
    ) -> None:
        self.store = store
        self.source = SourceOptions.for_batch(options)
        self.folder = folder or new_scratch_path(store.spark, "consumer")
        self.quarantine = Quarantine(store.spark, f"{self.folder}/quarantine")
        self._share = shard
        self._runs = AppendTable(store.spark, f"{self.folder}/runs", MESSAGE_SCHEMA)
        self._outcomes = AppendTable(
            store.spark, f"{self.folder}/outcomes", _OUTCOME_SCHEMA
        )

    def consume(
        self,
        run: int,
        handler: Callable[[DataFrame], object] | None = None,
        pending: DataFrame | None = None,
    ) -> DataFrame:
        """Consume all pending messages as one batch and return it. If the handler raises, nothing is acknowledged.

        Pass `pending` to skip the scan if this consumer's pending messages have already been selected.
        """
        received = self._receive(run, pending)
        if handler:
            handler(to_envelope(received))
        self._acknowledge(received, run)
        return to_envelope(received)

    def consume_each(self, run: int, handler: Callable[[DataFrame], DataFrame]) -> None:
        """Consume each queue as an independent batch in a single pass; see `outcomes` for the results.

        The handler takes the envelopes and returns a `queue` and an `error` for each failed message.
        A failure leaves that queue's entire batch pending without affecting the other queues.
        """
        received = self._receive(run)
        errors = (
            handler(to_envelope(received))
            .groupBy("queue")
            .agg(F.expr("min(error) AS error"), F.expr("true AS failed"))
        )
        message_counts = received.groupBy("queue").agg(F.expr("count(*) AS received"))
        outcomes = message_counts.join(errors, "queue", "left").selectExpr(
            "queue",
            "received",
            "failed IS NOT NULL AS failed",
            "IF(failed, 0, received) AS acknowledged",
            "error",
        )
        self._outcomes.append(outcomes, run)
        failed_queues = self._outcomes.read([run]).filter("failed")
        for failure in failed_queues.toLocalIterator():
            log.error(
                "Run %d left %d messages pending on %s: %s",
                run,
                failure.received,
                failure.queue,
                failure.error,
            )
        self._acknowledge(received.join(failed_queues, "queue", "left_anti"), run)

    def received(self) -> DataFrame:
        """Return the envelopes received across all runs, with a leading `run` column."""
        return to_envelope(
            self._runs.read_with_part().filter(IS_TEXT), "CAST(part AS int) AS run"
        )

    def outcomes(self) -> DataFrame:
        """Return the results of `consume_each` for each run and queue that had pending messages."""
        return (
            self._outcomes.read_with_part()
            .withColumn("run", F.col("part").cast("int"))
            .drop("part")
        )

    def _receive(self, run: int, pending: DataFrame | None = None) -> DataFrame:
        if pending is None:
            destination = self.source.destination
            in_shard = self._share.holds()
            messages = self.store.messages(destination).filter(in_shard)
            acks = self.store.acks(destination).filter(in_shard)
            pending = exclude_messages(messages, acks)
        self._runs.append(pending, run)
        batch = self._runs.read([run])
        self.quarantine.add_new(batch.filter(IS_NOT_TEXT), NOT_TEXT, run)
        return batch.filter(IS_TEXT)

    def _acknowledge(self, processed: DataFrame, run: int) -> None:
        acks = processed.withColumn(
            "client_id", F.lit(self.source.client_id).cast("string")
        )
        self.store.acknowledge(
            acks, f"{folder_name(self.folder)}.{run}", self.source.destination
        )


def consume_concurrently(
    store: MessageStore, options: Options, num_consumers: int, folder: str, run: int = 1
) -> DataFrame:
    """Drain one queue with parallel consumers and return the processed messages with their `consumer` number.

    The queue and its acknowledgements are scanned once. Pending messages are written partitioned by shard, and each
    consumer reads only its own partition.
    """
    destination = SourceOptions.for_batch(options).destination
    pending_table = AppendTable(
        store.spark, f"{folder}/pending", f"{MESSAGE_SCHEMA}, share int", ["share"]
    )
    pending = exclude_messages(store.messages(destination), store.acks(destination))
    pending_table.append(
        pending.withColumn("share", _assign_consumer_number(num_consumers)),
        run,
        spread=False,
    )
    shards = [Share(number, num_consumers) for number in range(1, num_consumers + 1)]
    consumers = {
        s.number: QueueConsumer(store, options, f"{folder}/reader-{s.number}", s)
        for s in shards
    }
    tasks = (
        partial(consumer.consume, run, pending=pending_table.read([run], [str(n)]))
        for n, consumer in consumers.items()
    )
    run_in_parallel(store.spark, *tasks)
    processed_dfs = (
        consumer.received().withColumn("consumer", F.lit(number))
        for number, consumer in consumers.items()
    )
    return union_all(processed_dfs)


def competing_consumers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    num_consumers: int = 4,
) -> DataFrame:
    """Consume and acknowledge the `orders` queue with competing consumers and return each message with its consumer."""
    folder = work_dir or new_scratch_path(spark, "competing-consumers")
    store = open_store(spark, data_dir, f"{folder}/store")
    return consume_concurrently(
        store, {"queue": "orders"}, num_consumers, folder
    ).select("messageId", "content", "consumer")


def _assign_consumer_number(num_consumers: int) -> Column:
    return F.expr(f"int(pmod(xxhash64(message_id), {num_consumers})) + 1")
