"""Replay stored messages for reprocessing, for example after a consumer bug."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import ALL_QUEUES, QUEUE, WILDCARD, queue
from queueframe.functions.times import timestamp_literal, to_epoch_micros
from queueframe.messages import IS_TEXT, deduplicate_messages, properties
from queueframe.plans.running import RunningAggregate, with_running_aggregates
from queueframe.sources.tables import read_table
from queueframe.storage.store import MessageStore

REPLAY_PREFIX = "replay."
REPLAY_QUEUES = queue(REPLAY_PREFIX + WILDCARD)


def replay(
    messages: DataFrame, store: MessageStore, start: str | datetime, end: str | datetime
) -> None:
    """Copy text messages enqueued in `[start, end)` from each queue `x` to `replay.x`.

    The `seq` property numbers each queue's copies in their original order. The writer id is derived
    from the time range, so rerunning the same replay is idempotent.
    """
    writer_id = f"replay-{to_epoch_micros(start)}-{to_epoch_micros(end)}"
    if store.last_batch_id(writer_id) >= 0:
        return
    in_time_range = (F.col("enqueued_at") >= timestamp_literal(start)) & (
        F.col("enqueued_at") < timestamp_literal(end)
    )
    to_replay = messages.filter(ALL_QUEUES.matches() & in_time_range).filter(IS_TEXT)
    # Only ids and timestamps are sorted; the bodies are shuffled once, by id.
    preceding_count = RunningAggregate("sum", "1", ["enqueued_at", "message_id"])
    positions = with_running_aggregates(
        to_replay.select("message_id", "queue", "enqueued_at"),
        ["queue"],
        earlier=preceding_count,
    )
    copies = deduplicate_messages(to_replay).join(
        positions.select("message_id", "earlier"), "message_id"
    )
    target_queue = F.regexp_replace(
        "queue", f"^{QUEUE}://", f"$0{REPLAY_PREFIX}"
    ).alias("queue")
    replay_properties = properties(
        replay_of="message_id", seq=F.expr("coalesce(earlier, 0) + 1")
    )
    store.send(
        copies.select(
            target_queue, "content", "correlation_id", "jms_type", replay_properties
        ),
        writer=writer_id,
    )


def archive_replay(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start: str = "2024-01-11",
    end: str = "2024-01-21",
) -> DataFrame:
    """Replay all queues over a time range, and return the messages on the replay queues."""
    store = MessageStore(spark, store_dir)
    replay(read_table(spark, data_dir, "messages"), store, start, end)
    return store.messages(REPLAY_QUEUES).selectExpr(
        "properties.replay_of AS source_id",
        "queue",
        "CAST(properties.seq AS bigint) AS seq",
        "content",
        "correlation_id",
        "jms_type",
    )
