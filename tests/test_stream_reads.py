"""Tests for streaming receivers, subscriptions, the batch monitor, the topic relay and the archiver."""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from queueframe import (
    BatchMonitor,
    Receiver,
    TableReceiver,
    TopicRelay,
    read_queue,
    read_stream,
    topic,
)
from queueframe.messages import ENVELOPE_COLUMNS
from queueframe.storage.store import SUBSCRIPTION_SCHEMA
from queueframe.streaming.archive import Archiver
from queueframe.streaming.subscriptions import DurableDelivery
from tests.support import (
    SimulatedCrash,
    at,
    crash,
    crash_after_each_batch,
    frame,
    message,
    collect_rows,
    collect_sorted_values,
)

ORDERS_OPTIONS = {"mqSrcType": "queue", "mqSrcName": "orders"}
NEWS_TOPIC = "topic://news"


def land(store, *messages):
    store.land(frame(store.spark, messages).coalesce(1))


def received(store, options, folder=None):
    """Run a receiver until it catches up and return the delivered message IDs."""
    message_ids = []
    Receiver(
        store,
        options,
        lambda batch_df, _batch_id: message_ids.extend(
            collect_sorted_values(batch_df, "messageId")
        ),
        folder,
    ).catch_up()
    return message_ids


def run_until_crash(job):
    with crash_after_each_batch(), pytest.raises(
        StreamingQueryException, match="SimulatedCrash"
    ):
        job.catch_up()


def test_stream_rejects_user_specified_schema(store):
    with pytest.raises(ValueError, match="fixed schema"):
        read_stream(store, ORDERS_OPTIONS, schema="content string")
    with pytest.raises(ValueError, match="fixed schema"):
        Receiver(store, ORDERS_OPTIONS, print, schema="content string")


def test_read_stream_supports_builtin_spark_sinks(spark, store, folder):
    land(store, message("1"), message("done"), message("blob", None, body_kind="bytes"))
    store.acknowledge(store.messages().filter("message_id = 'done'"))
    for _ in range(2):
        stream_df = read_stream(store, ORDERS_OPTIONS, skip_non_text=True)
        writer = stream_df.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", f"{folder}/position"
        )
        writer.format("parquet").start(f"{folder}/out").awaitTermination()
        land(store, message("1"), message("2"))
    result_df = spark.read.parquet(f"{folder}/out")
    assert (
        tuple(result_df.columns),
        collect_sorted_values(result_df, "messageId"),
    ) == (ENVELOPE_COLUMNS, ["1", "2"])


def test_read_stream_rejects_acknowledge_option_and_non_text_bodies(store):
    with pytest.raises(ValueError, match="Receiver"):
        read_stream(store, ORDERS_OPTIONS | {"acknowledge": True})
    land(store, message("blob", None, body_kind="bytes"))
    with pytest.raises(StreamingQueryException, match="bytes body"):
        read_stream(store, ORDERS_OPTIONS).writeStream.format("noop").trigger(
            availableNow=True
        ).start().awaitTermination()


def test_unacknowledged_messages_are_redelivered_without_checkpoint(store):
    assert received(store, ORDERS_OPTIONS) == []
    land(store, message("1"))
    assert received(store, ORDERS_OPTIONS) == ["1"]
    land(store, message("2"))
    assert received(store, ORDERS_OPTIONS) == ["1", "2"]
    assert store.acks().isEmpty()


def test_acknowledging_receiver_loses_no_messages_on_handler_failure(store, folder):
    options = ORDERS_OPTIONS | {"acknowledge": True}
    land(store, message("1"), message("blob", None, body_kind="bytes"))
    with pytest.raises(StreamingQueryException):
        Receiver(store, options, crash, folder).catch_up()
    assert store.acks().isEmpty()
    assert received(store, options, folder) == ["1"]
    assert collect_sorted_values(store.acks(), "message_id") == ["1"]
    assert received(store, ORDERS_OPTIONS) == []


def test_batch_replayed_after_ack_contains_same_messages(spark, store, folder):
    def overwrite_batch(batch_df, batch_id):
        batch_df.write.mode("overwrite").parquet(f"{folder}/out/{batch_id}")

    options = ORDERS_OPTIONS | {"acknowledge": True}
    land(store, message("1"), message("2"))
    run_until_crash(Receiver(store, options, overwrite_batch, folder))
    assert collect_sorted_values(store.acks(), "message_id") == ["1", "2"]
    Receiver(store, options, overwrite_batch, folder).catch_up()
    assert collect_sorted_values(
        spark.read.parquet(f"{folder}/out/0"), "messageId"
    ) == ["1", "2"]
    assert collect_sorted_values(store.acks(), "message_id") == ["1", "2"]


def test_receiver_limits_micro_batch_size_and_drops_late_duplicates(store, folder):
    land(store, message("old", enqueued_at=at(days=-400)))
    land(store, message("new"))
    land(
        store,
        message("old", enqueued_at=at(days=-400)),
        message("older", enqueued_at=at(days=-900)),
    )
    receiver = TableReceiver(
        store, ORDERS_OPTIONS | {"maxFilesPerTrigger": 1}, folder
    ).catch_up()
    assert len(receiver.delivered.parts()) == 3
    assert collect_sorted_values(receiver.delivered.read(), "messageId") == [
        "new",
        "old",
        "older",
    ]


def test_running_receiver_discovers_new_destination(store, folder):
    receiver = TableReceiver(store, ORDERS_OPTIONS | {"readInterval": 100}, folder)
    query = receiver.follow()
    try:
        query.processAllAvailable()
        land(store, message("1"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_values(receiver.delivered.read(), "messageId") == ["1"]


def test_durable_subscribers_progress_independently_from_first_start(store):
    def make_subscriber_options(client_id):
        return {"topic": "news", "clientId": client_id, "acknowledge": True}

    land(store, message("before", queue=NEWS_TOPIC))
    assert (
        received(store, make_subscriber_options("a"))
        == received(store, make_subscriber_options("b"))
        == []
    )
    land(
        store, message("while stopped", queue=NEWS_TOPIC, enqueued_at=datetime.now(UTC))
    )
    assert received(store, make_subscriber_options("a")) == ["while stopped"]
    assert received(store, make_subscriber_options("a")) == []
    assert received(store, make_subscriber_options("b")) == ["while stopped"]
    assert received(store, make_subscriber_options("late")) == []


def test_durable_subscription_rejects_wildcard_topic(store):
    with pytest.raises(ValueError, match="one topic"):
        received(store, {"topic": "news.>", "clientId": "a"})


def test_non_durable_subscriber_skips_backlog_and_keeps_no_checkpoint(
    store, folder, caplog
):
    land(
        store,
        message("before", queue=NEWS_TOPIC),
        message(
            "after",
            queue=NEWS_TOPIC,
            enqueued_at=datetime.now(UTC) + timedelta(hours=1),
        ),
    )
    assert (
        received(store, {"topic": "news"}, folder)
        == received(store, {"topic": "news"}, folder)
        == ["after"]
    )
    assert "not durable" in caplog.text


def test_durable_delivery_resumes_and_records_progress(spark, store, folder):
    store.subscribe(
        frame(
            spark,
            [
                (NEWS_TOPIC, "a", at()),
                (NEWS_TOPIC, "a", at(days=9)),
                (NEWS_TOPIC, "b", at(days=1)),
            ],
            SUBSCRIPTION_SCHEMA,
        )
    )
    land(
        store,
        message("0", queue=NEWS_TOPIC),
        message("blob", None, NEWS_TOPIC, body_kind="map"),
    )
    run_until_crash(DurableDelivery(store, folder))
    land(
        store,
        message("0", queue=NEWS_TOPIC),
        message("1", queue=NEWS_TOPIC, enqueued_at=at(days=1)),
    )
    job = DurableDelivery(store, folder).catch_up()
    assert collect_rows(job.deliveries.read(), "client_id", "messageId") == {
        ("a", "0"): 1,
        ("a", "1"): 1,
        ("b", "1"): 1,
    }
    assert set(collect_rows(job.progress())) == {
        (NEWS_TOPIC, "a", 2, at(days=1)),
        (NEWS_TOPIC, "b", 1, at(days=1)),
    }
    assert collect_sorted_values(job.quarantine.read(), "message_id") == ["blob"]


@pytest.mark.parametrize("acknowledge", [False, True])
def test_late_subscriber_is_backfilled_exactly_once_from_start_time(
    spark, store, folder, acknowledge
):
    def subscribe(client_id, start_day):
        store.subscribe(
            frame(
                spark,
                [(NEWS_TOPIC, client_id, at(days=start_day))],
                SUBSCRIPTION_SCHEMA,
            )
        )

    def publish(*days):
        land(
            store,
            *(
                message(str(day), queue=NEWS_TOPIC, enqueued_at=at(days=day))
                for day in days
            ),
        )

    subscribe("a", 1)
    publish(0, 1, 1)
    DurableDelivery(store, folder, acknowledge).catch_up()
    publish(2)
    run_until_crash(DurableDelivery(store, folder, acknowledge))
    subscribe("b", 1)
    publish(1, 3)
    original_hand_over = DurableDelivery._hand_over
    with patch.object(
        DurableDelivery, "_hand_over", lambda *args: crash(original_hand_over(*args))
    ):
        with pytest.raises(SimulatedCrash):
            DurableDelivery(store, folder, acknowledge).catch_up()
    DurableDelivery(store, folder, acknowledge).catch_up()
    subscribe("a", 0)
    job = DurableDelivery(store, folder, acknowledge).catch_up()
    expected = dict.fromkeys(
        [*(("a", day) for day in "0123"), *(("b", day) for day in "123")], 1
    )
    assert collect_rows(job.deliveries.read(), "client_id", "messageId") == expected
    assert collect_rows(store.acks(), "client_id", "message_id") == (
        expected if acknowledge else {}
    )
    assert collect_rows(job.progress(), "client_id", "delivered") == {
        ("a", 4): 1,
        ("b", 3): 1,
    }


def test_acknowledged_messages_are_not_redelivered_without_checkpoint(spark, store):
    store.subscribe(frame(spark, [(NEWS_TOPIC, "a", at())], SUBSCRIPTION_SCHEMA))
    land(store, message("0", queue=NEWS_TOPIC))
    assert [
        DurableDelivery(store, acknowledge=True).catch_up().deliveries.read().count()
        for _ in range(2)
    ] == [1, 0]


def test_monitor_logs_each_batch_and_audits_replayed_batch_once(store, folder, caplog):
    caplog.set_level(logging.INFO, "queueframe")
    land(store, message("1", "é"), message("2", None))
    run_until_crash(BatchMonitor(store, ORDERS_OPTIONS, folder))
    land(store, message("3", "abc"))
    monitor = BatchMonitor(store, ORDERS_OPTIONS, folder).catch_up()
    assert collect_rows(monitor.audit.read().drop("audited_at")) == {
        (0, 2, 1, 2): 1,
        (1, 1, 0, 3): 1,
    }
    assert (monitor.last_batch_id(), tuple(monitor.totals().first())) == (1, (3, 1, 5))
    assert "Batch 1\n  '[abc,null,null,3,queue://orders]'" in caplog.text


def test_relay_sends_each_envelope_once_without_acknowledging_source(store, folder):
    land(store, message("1", "a,b", jms_type="t"))
    run_until_crash(TopicRelay(store, ORDERS_OPTIONS, "out", folder))
    TopicRelay(store, ORDERS_OPTIONS, "out", folder).catch_up()
    assert collect_sorted_values(store.messages(topic("out")), "content") == [
        "[a,b,null,t,1,queue://orders]"
    ]
    assert read_queue(store, {"queue": "orders"}).count() == 1


@pytest.mark.parametrize(("target", "position"), [("", "somewhere"), ("out", "")])
def test_relay_requires_topic_and_checkpoint_dir(store, target, position):
    with pytest.raises(ValueError):
        TopicRelay(store, ORDERS_OPTIONS, target, position)


def test_archiver_partitions_late_rows_by_enqueue_date(store, folder):
    special_char_queue = "queue://Büro/a=b%20c"
    land(
        store,
        message("1", queue=special_char_queue),
        message("2", enqueued_at=at(days=5)),
    )
    run_until_crash(Archiver(store.stream(), folder))
    land(
        store,
        message("1", queue=special_char_queue),
        message("late", None, special_char_queue, body_kind="bytes"),
    )
    archiver = Archiver(store.stream(), folder).catch_up()
    assert collect_rows(
        archiver.contents(), "queue", "day", "messages", "content_bytes"
    ) == {
        (special_char_queue, at().date(), 2, 4): 1,
        ("queue://orders", at(days=5).date(), 1, 4): 1,
    }
    assert len(list(Path(folder).glob("archive/destination=*/day=*"))) == 2
