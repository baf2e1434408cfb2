"""Move repeatedly failing messages to a dead-letter queue and redrive them to their source queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import ALL_QUEUES, Destination, queue
from queueframe.messages import exclude_messages, select_messages_by_id, properties
from queueframe.sources.tables import open_store, read_table
from queueframe.storage.store import MessageStore
from queueframe.storage.workspace import materialize

DEAD_LETTER_QUEUE = queue("dead.letters")
# The first delivery and six redeliveries.
MAX_FAILURES = 7

_COPIED_COLUMNS = ("content", "correlation_id", "jms_type", "body_kind")


def move_dead_letters(
    store: MessageStore,
    rollbacks: DataFrame,
    target: Destination = DEAD_LETTER_QUEUE,
    max_failures: int = MAX_FAILURES,
) -> None:
    """Copy pending queue messages with at least `max_failures` failures to `target`, then acknowledge them.

    If the job fails between the two steps, a rerun skips the existing copies and only acknowledges.
    """
    failures = (
        rollbacks.distinct()
        .groupBy("message_id")
        .agg(
            F.expr("count(*) AS failures"),
            F.expr("max(struct(rolled_back_at, error_text)).error_text AS last_error"),
        )
    )
    retries_exhausted = materialize(
        exclude_messages(
            failures.filter(F.col("failures") >= max_failures), store.acks(ALL_QUEUES)
        )
    )
    originals = store.messages(ALL_QUEUES).filter("properties.dead_letter_of IS NULL")
    dead_letters = materialize(select_messages_by_id(originals, retries_exhausted))
    copied_ids = read_dead_letters(store, target).selectExpr("source_id AS message_id")
    lineage = properties(
        dead_letter_of="message_id",
        source_queue="queue",
        failures="failures",
        last_error="last_error",
    )
    to_copy = dead_letters.join(copied_ids, "message_id", "left_anti")
    store.send(to_copy.select(*_COPIED_COLUMNS, lineage), target)
    store.acknowledge(dead_letters)


def redrive(
    store: MessageStore,
    source: Destination = DEAD_LETTER_QUEUE,
    condition: str = "true",
) -> None:
    """Resend pending dead letters to their source queues, for example after a fix, then acknowledge them.

    `condition` is a SQL predicate that filters the messages, such as `properties.last_error LIKE 'Timeout%'`.
    Redriven messages get new ids, which resets their failure counts.
    """
    dead_letters = (
        store.messages(source)
        .filter("properties.dead_letter_of IS NOT NULL")
        .filter(condition)
    )
    pending = materialize(exclude_messages(dead_letters, store.acks(source)))
    redriven_ids = (
        store.messages(ALL_QUEUES)
        .selectExpr("properties.redriven_from AS message_id")
        .dropna()
    )
    lineage = properties(
        redriven_from="message_id", original_id="properties.dead_letter_of"
    )
    original_queue = F.col("properties.source_queue").alias("queue")
    store.send(
        pending.join(redriven_ids, "message_id", "left_anti").select(
            original_queue, *_COPIED_COLUMNS, lineage
        )
    )
    store.acknowledge(pending, destination=source)


def read_redriven_messages(store: MessageStore) -> DataFrame:
    """Return the messages sent by `redrive`, with the id of the original failed message as `source_id`."""
    redriven = store.messages(ALL_QUEUES).filter("properties.redriven_from IS NOT NULL")
    return redriven.selectExpr(
        "properties.original_id AS source_id", "queue", *_COPIED_COLUMNS
    )


def read_dead_letters(
    store: MessageStore, target: Destination = DEAD_LETTER_QUEUE
) -> DataFrame:
    """Return the messages moved to `target`, with their source, failure count and last error."""
    return (
        store.messages(target)
        .filter("properties.dead_letter_of IS NOT NULL")
        .selectExpr(
            "properties.dead_letter_of AS source_id",
            "properties.source_queue AS source_queue",
            "content",
            "CAST(properties.failures AS bigint) AS failures",
            "properties.last_error AS last_error",
        )
    )


def dead_letter_move(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Move all queue messages with at least seven failures to the dead-letter queue and return its contents."""
    store = open_store(spark, data_dir, store_dir)
    move_dead_letters(store, read_table(spark, data_dir, "rollbacks"))
    return read_dead_letters(store)
