"""Streaming traffic aggregations per destination. Late messages are never dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import Destination, topic
from queueframe.messages import IS_NOT_TEXT, content_bytes
from queueframe.payloads.json_rows import parse_json_rows
from queueframe.plans.bursts import SPAN_SCHEMA, merge_spans, aggregate_tick_spans
from queueframe.sources.tables import stream_table
from queueframe.storage.store import MessageStore
from queueframe.storage.workspace import new_scratch_path
from queueframe.streaming.job import MessageJob

BURST_GAP_MS = 2000
TOTALS_TOPIC = topic("totals")

_WINDOW_SCHEMA = "queue string, window_start timestamp, messages bigint, non_text bigint, content_bytes bigint"
_TOTAL_SCHEMA = "queue string, jms_type string, messages bigint"


class TrafficWindows(MessageJob):
    """Maintains message, non-text message and byte counts per destination and sliding window in `figures`."""

    def __init__(
        self,
        messages: DataFrame,
        folder: str | None = None,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ) -> None:
        non_text = F.expr(f"CAST({IS_NOT_TEXT} AS bigint) AS non_text")
        super().__init__(
            messages.select(
                "message_id", "queue", "enqueued_at", non_text, content_bytes()
            ),
            folder,
        )
        self._window = F.window("enqueued_at", length, slide)
        self.figures = self._merge_table(
            "figures",
            _WINDOW_SCHEMA,
            partial(_sum_by_keys, keys=("queue", "window_start")),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        windowed = batch.withColumn("window", self._window)
        self.figures.merge(
            windowed.selectExpr(
                "queue",
                "window.start AS window_start",
                "1L AS messages",
                "non_text",
                "content_bytes",
            ),
            batch_id,
        )


class BurstTracker(MessageJob):
    """Sessionizes each destination's messages into bursts, split by inactivity gaps longer than `gap_ms`.

    Bursts are never finalized, so a late message can extend a burst or merge two.
    """

    def __init__(
        self, messages: DataFrame, folder: str | None = None, gap_ms: int = BURST_GAP_MS
    ) -> None:
        super().__init__(
            messages.select("message_id", "queue", "enqueued_at", content_bytes()),
            folder,
        )
        self._gap_ms = gap_ms
        self._spans = self._merge_table(
            "bursts", SPAN_SCHEMA, partial(merge_spans, gap_ms=gap_ms)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._spans.merge(
            aggregate_tick_spans(batch, self._gap_ms).drop("tick"), batch_id
        )

    def bursts(self) -> DataFrame:
        """Return one row per burst detected so far."""
        time_bounds = (
            "timestamp_micros(first_us) AS first_at",
            "timestamp_micros(last_us) AS last_at",
        )
        return self._spans.read().selectExpr(
            "queue", *time_bounds, "messages", "content_bytes"
        )


class TotalsPublisher(MessageJob):
    """Counts messages per destination and type, and publishes the counts updated by each batch as JSON."""

    def __init__(
        self,
        messages: DataFrame,
        store: MessageStore,
        target: Destination,
        folder: str | None = None,
    ) -> None:
        super().__init__(
            messages.select("message_id", "queue", "jms_type", "enqueued_at"), folder
        )
        self.store = store
        self.target = target
        self._counts = self._merge_table(
            "counts", _TOTAL_SCHEMA, partial(_sum_by_keys, keys=("queue", "jms_type"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.merge(
            batch.selectExpr("queue", "jms_type", "1L AS messages"), batch_id
        )
        updated_keys = batch.selectExpr(
            "queue AS touched_queue", "jms_type AS touched_type"
        ).distinct()
        updates = self._counts.read().join(
            updated_keys,
            F.expr("queue = touched_queue AND jms_type <=> touched_type"),
            "left_semi",
        )
        self.store.send(
            updates.selectExpr("to_json(struct(*)) AS content"),
            self.target,
            self.writer,
            batch_id,
        )


def get_latest_totals(updates: DataFrame) -> DataFrame:
    """Parse `TotalsPublisher` messages and return the latest (maximum) count per destination and type."""
    return (
        parse_json_rows(updates, _TOTAL_SCHEMA)
        .groupBy("queue", "jms_type")
        .agg(F.max("messages").alias("messages"))
    )


def traffic_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return throughput per destination in ten-minute windows that slide every five minutes."""
    return (
        TrafficWindows(stream_table(spark, data_dir, "messages"), work_dir)
        .catch_up()
        .figures.read()
    )


def idle_gap_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the message bursts for each destination."""
    return (
        BurstTracker(stream_table(spark, data_dir, "messages"), work_dir)
        .catch_up()
        .bursts()
    )


def stream_aggregate_publish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish running counts to the `totals` topic and return the latest counts read back from it."""
    folder = work_dir or new_scratch_path(spark, "totals")
    store = MessageStore(spark, f"{folder}/store")
    TotalsPublisher(
        stream_table(spark, data_dir, "messages"), store, TOTALS_TOPIC, folder
    ).catch_up()
    return get_latest_totals(store.messages(TOTALS_TOPIC))


def _sum_by_keys(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in rows.columns if name not in keys)
    )
