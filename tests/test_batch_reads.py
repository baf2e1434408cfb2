"""Tests for scanning and consuming queues in batch mode."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from queueframe import MessageStore, Quarantine, QueueConsumer, Share, read_queue
from queueframe.messages import ENVELOPE_COLUMNS
from queueframe.sources.consume import consume_concurrently
from tests.support import (
    SimulatedCrash,
    at,
    crash,
    frame,
    message,
    collect_rows,
    collect_sorted_values,
)

ORDERS_OPTIONS = {"queue": "orders"}


def land(store, *messages):
    store.land(frame(store.spark, messages))


def get_pending_ids(store, queue_name="orders"):
    return collect_sorted_values(read_queue(store, {"queue": queue_name}), "messageId")


def test_unknown_queue_is_empty_and_user_schema_is_ignored(store):
    result_df = read_queue(store, ORDERS_OPTIONS, schema="content bigint")
    assert (result_df.dtypes, result_df.count()) == (
        [(name, "string") for name in ENVELOPE_COLUMNS],
        0,
    )


def test_scan_deduplicates_without_consuming(store):
    land(
        store,
        message("1", None),
        message("1", None),
        message("2", ""),
        message("3", queue="topic://orders"),
    )
    for _ in range(2):
        assert collect_rows(
            read_queue(store, ORDERS_OPTIONS), "messageId", "content"
        ) == {("1", None): 1, ("2", ""): 1}


def test_pending_non_text_message_fails_read_including_count(store):
    land(
        store,
        message("text"),
        message("blob", None, body_kind="bytes"),
        message("other", queue="queue://other"),
    )
    with pytest.raises(PySparkException, match="blob has a bytes body"):
        read_queue(store, ORDERS_OPTIONS).count()
    with pytest.raises(PySparkException, match="blob has a bytes body"):
        read_queue(store, ORDERS_OPTIONS | {"acknowledge": True})
    assert get_pending_ids(store, "other") == ["other"]
    store.acknowledge(store.messages().filter("message_id = 'blob'"))
    assert get_pending_ids(store) == ["text"]


def test_non_text_messages_are_quarantined_once(spark, store, folder):
    land(store, message("text"), message("blob", None, body_kind="bytes"))
    quarantine = Quarantine(spark, folder)
    for _ in range(2):
        assert collect_sorted_values(
            read_queue(store, ORDERS_OPTIONS, quarantine=quarantine), "messageId"
        ) == ["text"]
    assert collect_rows(quarantine.read(), "message_id", "body_kind", "reason") == {
        ("blob", "bytes", "not_text"): 1
    }
    assert store.acks().isEmpty()


def test_acknowledging_read_drains_queue_and_result_stays_readable(store):
    land(store, message("1"))
    consumed_df = read_queue(
        store, ORDERS_OPTIONS | {"acknowledge": "true", "clientId": "me"}
    )
    assert get_pending_ids(store) == []
    assert (
        collect_sorted_values(consumed_df, "messageId")
        == collect_sorted_values(consumed_df, "messageId")
        == ["1"]
    )
    assert collect_sorted_values(store.acks(), "client_id") == ["me"]


def test_each_run_consumes_only_new_messages(store, folder):
    consumer = QueueConsumer(store, ORDERS_OPTIONS, folder)
    land(store, message("1"), message("blob", None, body_kind="map"))
    consumer.consume(1)
    land(store, message("1"), message("2"))
    consumer.consume(2)
    consumer.consume(3)
    assert collect_rows(consumer.received(), "run", "messageId") == {
        (1, "1"): 1,
        (2, "2"): 1,
    }
    assert collect_sorted_values(consumer.quarantine.read(), "message_id") == ["blob"]
    assert collect_sorted_values(store.acks(), "message_id") == ["1", "2"]


def test_handler_failure_leaves_messages_unacknowledged(store, folder):
    land(store, message("1"))
    with pytest.raises(SimulatedCrash):
        QueueConsumer(store, ORDERS_OPTIONS, folder).consume(1, crash)
    assert get_pending_ids(store) == ["1"]


def test_retried_run_does_not_acknowledge_new_messages(store, folder):
    land(store, message("1"))
    with patch.object(MessageStore, "acknowledge", crash), pytest.raises(
        SimulatedCrash
    ):
        QueueConsumer(store, ORDERS_OPTIONS, folder).consume(1)
    land(store, message("2"))
    assert collect_sorted_values(
        QueueConsumer(store, ORDERS_OPTIONS, folder).consume(1), "messageId"
    ) == ["1"]
    assert get_pending_ids(store) == ["2"]


def test_failing_queue_does_not_block_other_queues(store, folder, caplog):
    land(
        store, message("1", "poison"), message("2"), message("3", queue="queue://other")
    )
    consumer = QueueConsumer(store, {"queue": ">"}, folder)
    for run in (1, 2):
        consumer.consume_each(
            run,
            lambda batch_df: batch_df.filter("content = 'poison'").selectExpr(
                "queue", "'bad' AS error"
            ),
        )
    assert set(
        collect_rows(
            consumer.outcomes(), "run", "queue", "received", "failed", "acknowledged"
        )
    ) == {
        (1, "queue://orders", 2, True, 0),
        (1, "queue://other", 1, False, 1),
        (2, "queue://orders", 2, True, 0),
    }
    assert get_pending_ids(store, ">") == ["1", "2"]
    assert "2 messages pending on queue://orders: bad" in caplog.text


def test_competing_consumers_process_each_message_once(store, folder):
    ids = [f"ID:{i:03}" for i in range(100)]
    land(store, *map(message, ids * 2))
    consumed_df = consume_concurrently(store, ORDERS_OPTIONS, 4, folder)
    assert collect_sorted_values(consumed_df, "messageId") == ids
    assert set(collect_sorted_values(consumed_df, "consumer")) == {1, 2, 3, 4}
    assert get_pending_ids(store) == []


def test_share_rejects_out_of_range_consumer_number():
    with pytest.raises(ValueError):
        Share(0, 4)


def test_read_with_start_time_stops_at_first_idle_timeout(spark, store):
    store.land(
        frame(
            spark,
            [
                message(str(second), enqueued_at=at(seconds=second))
                for second in (-9, 1, 3, 6)
            ],
        )
    )
    options = {"queue": "orders", "receiver.timeout": 2000}
    assert collect_sorted_values(
        read_queue(store, options, started_at=at()), "messageId"
    ) == ["-9", "1", "3"]
    read_queue(store, options | {"acknowledge": True}, started_at=at())
    assert collect_sorted_values(read_queue(store, options), "messageId") == ["6"]


def test_competing_consumers_scan_the_queue_once(spark, store, folder):
    store.land(frame(spark, [message(str(i)) for i in range(40)]))
    with patch.object(store, "messages", wraps=store.messages) as messages_spy:
        consumed_df = consume_concurrently(store, {"queue": "orders"}, 4, folder)
    assert (
        messages_spy.call_count,
        len(set(collect_sorted_values(consumed_df, "messageId"))),
        consumed_df.count(),
    ) == (1, 40, 40)
