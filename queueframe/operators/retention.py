"""Apply retention policies to purge consumed and expired messages from a store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import ALL_TOPICS
from queueframe.functions.times import MICROS_PER_HOUR, floor_div, to_epoch_micros
from queueframe.messages import select_message_metadata, deduplicate_messages
from queueframe.sources.tables import open_store, read_table
from queueframe.storage.append_table import AppendTable
from queueframe.storage.store import MessageStore
from queueframe.storage.workspace import run_in_parallel, new_scratch_path
from queueframe.subscribers import get_durable_subscriptions

_PART = "kept"
_OUTCOME_SCHEMA = (
    "message_id string, queue string, enqueued_at timestamp, outcome string"
)


def retention_outcomes(
    store: MessageStore, destinations: DataFrame, now: str | datetime
) -> DataFrame:
    """Classify each message as `consumed`, `expired` (past its destination's `retention_hours`) or `kept`.

    Any acknowledgement consumes a queue message. A topic message is consumed once it is acknowledged
    by every durable subscriber that was subscribed when it was enqueued.
    """
    messages = store.messages()
    acks = store.acks()
    is_topic = ALL_TOPICS.matches()
    acked_ids = acks.selectExpr("message_id", "true AS consumed").distinct()
    queue_status = select_message_metadata(
        messages.filter(~is_topic), "queue", "enqueued_at"
    ).join(acked_ids, "message_id", "left")
    topic_status = _get_topic_consumption_status(
        select_message_metadata(messages.filter(is_topic), "queue", "enqueued_at"),
        store,
        acks,
    )
    # Whole hours that the message's age strictly exceeds; comparing in hours avoids overflow.
    age_hours = floor_div(
        f"{to_epoch_micros(now)}L - unix_micros(enqueued_at) - 1", MICROS_PER_HOUR
    )
    outcome = (
        F.when(F.col("consumed"), "consumed")
        .when(age_hours >= F.col("retention_hours"), "expired")
        .otherwise("kept")
    )
    with_retention = queue_status.unionByName(topic_status).join(
        destinations, "queue", "left"
    )
    return with_retention.select(
        "message_id", "queue", "enqueued_at", outcome.alias("outcome")
    )


def purge(
    store: MessageStore, destinations: DataFrame, now: str | datetime, new_root: str
) -> DataFrame:
    """Copy retained messages, their acknowledgements, subscriptions and writer commit markers to a new store.

    The old store is not modified, so it stays readable until clients switch to `new_root`; pause its
    writers until then. A rerun resumes an incomplete purge. Returns the outcome of every message.
    """
    spark = store.spark
    outcomes_table = AppendTable(spark, f"{new_root}/purge_outcomes", _OUTCOME_SCHEMA)
    outcomes_table.append(retention_outcomes(store, destinations, now), "all")
    retained = outcomes_table.read().filter("outcome = 'kept'").drop("outcome")
    new_store = MessageStore(spark, new_root)
    run_in_parallel(
        spark,
        lambda: new_store.land(
            deduplicate_messages(store.messages()).join(
                retained, "message_id", "left_semi"
            ),
            _PART,
        ),
        lambda: new_store.acknowledge(
            store.acks().distinct().join(retained, "message_id"), _PART
        ),
        lambda: new_store.subscribe(store.subscriptions(), _PART),
        lambda: new_store.adopt_writers(store),
    )
    return outcomes_table.read().drop("enqueued_at")


def retention_purge(
    spark: SparkSession,
    data_dir: str,
    new_root: str | None = None,
    now: str = "2024-01-31",
) -> DataFrame:
    """Write a purged copy of the store in `data_dir`, and return each message's retention outcome."""
    store = open_store(spark, data_dir)
    store.subscribe(
        get_durable_subscriptions(read_table(spark, data_dir, "subscriptions"))
    )
    return purge(
        store,
        read_table(spark, data_dir, "destinations"),
        now,
        new_root or new_scratch_path(spark, "purged-store"),
    )


def _get_topic_consumption_status(
    topic_messages: DataFrame, store: MessageStore, acks: DataFrame
) -> DataFrame:
    expected_deliveries = topic_messages.join(
        store.subscriptions(),
        F.expr("queue = topic AND enqueued_at >= subscribed_at"),
        "left",
    )
    client_acks = acks.selectExpr("message_id", "client_id", "true AS acked").distinct()
    by_message = expected_deliveries.join(
        client_acks, ["message_id", "client_id"], "left"
    ).groupBy(topic_messages.columns)
    return by_message.agg(
        F.expr("bool_and(client_id IS NULL OR acked IS NOT NULL) AS consumed")
    )
