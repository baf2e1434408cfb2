"""Fan out topic messages to many subscribers in one pass by joining with their session table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from queueframe.destinations import ALL_TOPICS
from queueframe.messages import ENVELOPE_SCHEMA, IS_NOT_TEXT, IS_TEXT, to_envelope
from queueframe.plans.extent import TimeCoverage
from queueframe.plans.intervals import join_periods, explode_periods_by_day
from queueframe.sources.stream import NOT_DURABLE_WARNING
from queueframe.sources.tables import open_store, read_table, stream_table
from queueframe.storage.quarantine import NOT_TEXT
from queueframe.storage.store import SUBSCRIPTION_SCHEMA, MessageStore
from queueframe.storage.workspace import (
    cached,
    run_in_parallel,
    materialize,
    new_scratch_path,
)
from queueframe.streaming.job import MessageJob
from queueframe.subscribers import fan_out_to_subscribers, get_durable_subscriptions

log = logging.getLogger(__name__)

_SUBSCRIBER_KEY_COLUMNS = ["topic", "client_id"]
_DELIVERY_KEY_COLUMNS = ["message_id", "client_id"]
_PROGRESS_SCHEMA = (
    "topic string, client_id string, delivered bigint, newest_at timestamp"
)


class DurableDelivery(MessageJob):
    """Delivers to each of the store's durable subscriptions every text message enqueued since it started.

    Messages that arrive while the job is stopped are delivered when it resumes. With
    `acknowledge`, messages that a subscriber has already acknowledged are skipped, and the
    rest are acknowledged once written to `deliveries`.

    A subscription added to the store later is registered when the job starts or finishes a batch.
    It is backfilled once from the batches already processed, then receives new batches as they arrive.
    """

    def __init__(
        self, store: MessageStore, folder: str | None = None, acknowledge: bool = False
    ) -> None:
        super().__init__(store.stream(ALL_TOPICS).drop("sent_at", "properties"), folder)
        self.store = store
        self.acknowledge = acknowledge
        self.deliveries = self._append_table(
            "deliveries", f"client_id string, {ENVELOPE_SCHEMA}, enqueued_at timestamp"
        )
        self._streamed = self._merge_table(
            "progress", _PROGRESS_SCHEMA, _merge_progress
        )
        # Both tables name their parts `<last delivered batch ID>_<store subscriptions version>`.
        self._admitted = self._append_table(
            "admitted", f"{SUBSCRIPTION_SCHEMA}, served_from timestamp"
        )
        self._backfilled = self._append_table("backfilled", _PROGRESS_SCHEMA)

    def progress(self) -> DataFrame:
        """Return each subscriber's `delivered` count and the enqueue time of its latest message."""
        return _merge_progress(self._streamed.read().union(self._backfilled.read()))

    def start(self, interval: str | None = None) -> StreamingQuery:
        self._admit()
        return super().start(interval)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            self.spark,
            lambda: self._deliver(batch.filter(IS_TEXT), batch_id),
            lambda: self.quarantine.add(batch.filter(IS_NOT_TEXT), NOT_TEXT, batch_id),
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        super()._on_batch(batch, batch_id)
        self._admit()

    def _deliver(self, messages: DataFrame, batch_id: int) -> None:
        pending = fan_out_to_subscribers(messages, self._subscribers())
        use_index = self.store.ack_index_pays(batch_id)
        self._streamed.merge(
            self._hand_over(pending, TimeCoverage(messages), batch_id, use_index),
            batch_id,
        )

    def _subscribers(self) -> DataFrame:
        return (
            self._admitted.read()
            .groupBy(*_SUBSCRIBER_KEY_COLUMNS)
            .agg(F.min("subscribed_at").alias("subscribed_at"))
        )

    def _admit(self) -> None:
        """Register new and backdated subscriptions, and complete any pending backfills."""
        version = self.store.subscriptions_version()
        if not any(part.endswith(f"_{version}") for part in self._admitted.parts()):
            last_batch_id = max(
                (int(part) for part in self.deliveries.parts() if part.isdigit()),
                default=-1,
            )
            # A backfill relies on the ledger, so an interrupted batch must be replayed first.
            if last_batch_id < 0 or self.ledger.has(last_batch_id):
                registered = self._subscribers().withColumnRenamed(
                    "subscribed_at", "served_from"
                )
                subscriptions = self.store.subscriptions().join(
                    registered, _SUBSCRIBER_KEY_COLUMNS, "left"
                )
                new_or_backdated = subscriptions.filter(
                    "served_from IS NULL OR subscribed_at < served_from"
                )
                self._admitted.append(new_or_backdated, f"{last_batch_id}_{version}")
        for part in set(self._admitted.parts()) - set(self._backfilled.parts()):
            if (last_batch_id := int(part.partition("_")[0])) >= 0:
                self._backfill(part, last_batch_id)

    def _backfill(self, part: str, last_batch_id: int) -> None:
        eligible = fan_out_to_subscribers(
            self.store.messages(ALL_TOPICS).filter(IS_TEXT), self._admitted.read([part])
        )
        missed = materialize(
            eligible.filter(
                "served_from IS NULL OR enqueued_at < served_from"
            ).dropDuplicates(_DELIVERY_KEY_COLUMNS)
        )
        coverage = TimeCoverage(missed)
        backlog = missed.join(
            self.ledger.before(last_batch_id + 1, coverage), "message_id", "left_semi"
        )
        self._backfilled.append(
            _merge_progress(self._hand_over(backlog, coverage, f"backfill_{part}")),
            part,
        )

    def _hand_over(
        self,
        pending: DataFrame,
        coverage: TimeCoverage,
        part: str | int,
        use_index: bool = False,
    ) -> DataFrame:
        """Write a part of `deliveries`, acknowledge it if enabled, and return its progress rows."""
        if self.acknowledge:
            acked = self.store.acks_of(
                coverage, ALL_TOPICS, except_writer=self.writer, indexed=use_index
            )
            pending = pending.join(
                acked.select(_DELIVERY_KEY_COLUMNS).distinct(),
                _DELIVERY_KEY_COLUMNS,
                "left_anti",
            )
        self.deliveries.append(to_envelope(pending, "client_id", "enqueued_at"), part)
        written = self.deliveries.read([part])
        if self.acknowledge:
            acks = written.selectExpr(
                "messageId AS message_id", "queue", "enqueued_at", "client_id"
            )
            self.store.acknowledge(acks, f"{self.writer}.{part}", within=coverage)
        return written.selectExpr(
            "queue AS topic", "client_id", "1L AS delivered", "enqueued_at AS newest_at"
        )


class TemporaryDelivery(MessageJob):
    """Delivers to each session without a client ID the text messages that arrive on its topic while it is active.

    Sessions are non-durable: they have no backlog and save no position for a later session to resume from.
    """

    def __init__(
        self, messages: DataFrame, sessions: DataFrame, folder: str | None = None
    ) -> None:
        log.warning(NOT_DURABLE_WARNING)
        self._sessions = sessions.filter("coalesce(client_id, '') = ''").selectExpr(
            "session_id",
            "topic AS queue",
            "started_at AS opens_at",
            "stopped_at AS closes_at",
        )
        super().__init__(
            messages.drop("sent_at", "properties").join(
                self._sessions, "queue", "left_semi"
            ),
            folder,
        )
        self.deliveries = self._append_table(
            "deliveries", f"session_id bigint, {ENVELOPE_SCHEMA}"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            self.spark,
            lambda: self._deliver(batch.filter(IS_TEXT), batch_id),
            lambda: self.quarantine.add(batch.filter(IS_NOT_TEXT), NOT_TEXT, batch_id),
        )

    def _deliver(self, messages: DataFrame, batch_id: int) -> None:
        with cached(
            explode_periods_by_day(self._sessions, messages)
        ) as sessions_by_day:
            self.deliveries.append(
                to_envelope(join_periods(messages, sessions_by_day), "session_id"),
                batch_id,
            )


def topic_ack_resume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume all durable subscribers and return the messages each had not yet acknowledged."""
    folder = work_dir or new_scratch_path(spark, "topic-ack-resume")
    store = open_store(spark, data_dir, f"{folder}/store")
    store.subscribe(
        get_durable_subscriptions(read_table(spark, data_dir, "subscriptions"))
    )
    job = DurableDelivery(store, folder, acknowledge=True).catch_up()
    return job.deliveries.read().select("client_id", "messageId", "queue", "content")


def topic_ephemeral_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the messages delivered to each anonymous session."""
    sessions = read_table(spark, data_dir, "subscriptions")
    return (
        TemporaryDelivery(stream_table(spark, data_dir, "messages"), sessions, work_dir)
        .catch_up()
        .deliveries.read()
    )


def _merge_progress(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_SUBSCRIBER_KEY_COLUMNS).agg(
        F.expr("sum(delivered) AS delivered"), F.expr("max(newest_at) AS newest_at")
    )
