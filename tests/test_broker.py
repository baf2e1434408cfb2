"""Tests for live broker jobs, using a fake client and dummy credentials."""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from queueframe import read_queue
from queueframe.broker.client import Backoff, Broker, BrokerUnavailable
from queueframe.broker.ingest import IngestLimits, ingest, read_live_queue
from queueframe.broker.publish import (
    BrokerPublisher,
    publish_batch_to_broker,
    publish_to_broker,
)
from queueframe.broker.receiver import LiveReceiver, LiveTableReceiver
from queueframe.broker.relay import LiveRelay
from queueframe.storage.file_stream import stream_files
from tests.fake_broker import FakeBroker, FakeTopic
from tests.support import (
    SimulatedCrash,
    at,
    crash,
    crash_after_each_batch,
    message,
    collect_rows,
    collect_sorted_values,
)

ORDERS_OPTIONS = {"connection": "fake", "queue": "orders"}
ORDERS_ACK_OPTIONS = ORDERS_OPTIONS | {"acknowledge": True}
NEWS_OPTIONS = {"connection": "fake", "topic": "news"}
FAST_RETRY_LIMITS = IngestLimits(chunk_messages=2, backoff=Backoff(first_seconds=0.01))


@pytest.mark.parametrize(
    "options",
    [{"queue": "q"}, {"connection": "other", "queue": "q"}, {"connection": "fake"}],
)
def test_invalid_options_are_rejected_before_connecting(
    spark, store, tmp_path, options
):
    broker = FakeBroker(tmp_path / "broker")
    with pytest.raises(ValueError):
        ingest(store, options, {"fake": broker})
    with pytest.raises(ValueError):
        publish_to_broker(spark.range(1), options, {"fake": broker})
    assert not broker.calls()


@pytest.mark.parametrize(
    ("given", "used"),
    [
        ({"username": "u"}, (None, None)),
        ({"password": "pw"}, (None, None)),
        ({"username": "u", "password": "pw"}, ("u", "pw")),
    ],
)
def test_partial_credentials_are_ignored_and_repr_hides_password(given, used):
    broker = Broker.from_options({"connection": "fake", **given}, {"fake": print})
    assert (
        broker.settings.username,
        broker.settings.password,
        broker.settings.url,
    ) == (*used, None)
    assert "pw" not in repr(broker)


def test_backoff_is_exponential_and_capped():
    assert [Backoff(1, 5).seconds(outages) for outages in (1, 2, 3, 4, 5000)] == [
        1,
        2,
        4,
        5,
        5,
    ]


def test_ingest_stores_each_chunk_before_ack(store, tmp_path):
    broker = FakeBroker(
        tmp_path / "broker",
        [[message("1"), message("2"), message("3")]],
        watched=Path(store.root),
    )
    assert (
        ingest(
            store,
            ORDERS_OPTIONS | {"brokerUrl": "somewhere", "clientId": "me"},
            {"fake": broker},
            1,
            FAST_RETRY_LIMITS,
        )
        == 3
    )
    receive_call = ["receive", "queue://orders", 3000]
    assert broker.calls() == [
        ["connect", "somewhere", None, None, "me"],
        receive_call,
        ["acknowledge", 2, 1],
        receive_call,
        ["acknowledge", 3, 2],
        receive_call,
        ["close"],
    ]


def test_ingest_without_ack_leaves_messages_on_broker(store, tmp_path):
    broker = FakeBroker(
        tmp_path / "broker", [[message("1"), message("2"), message("3")]]
    )
    ingested_counts = [
        ingest(
            store,
            ORDERS_OPTIONS | {"acknowledge": False},
            {"fake": broker},
            1,
            FAST_RETRY_LIMITS,
        )
        for _ in range(2)
    ]
    assert ingested_counts == [3, 3]
    assert "acknowledge" not in broker.call_names()
    assert collect_sorted_values(read_queue(store, ORDERS_OPTIONS), "messageId") == [
        "1",
        "2",
        "3",
    ]


def test_parallel_receivers_reconnect_and_reads_are_deduplicated(store, tmp_path):
    backlogs = [
        [message("1", None), message("2", "", "queue://büro/1")],
        [message("1", None), message("3")],
        [],
    ]
    broker = FakeBroker(
        tmp_path / "broker", backlogs, outages=("connect", "acknowledge")
    )
    ingest(
        store,
        ORDERS_OPTIONS | {"clientId": "me"},
        {"fake": broker},
        3,
        FAST_RETRY_LIMITS,
    )
    assert store.messages().count() == 8
    assert collect_rows(read_queue(store, {"queue": ">"}), "messageId", "content") == {
        ("1", None): 1,
        ("2", ""): 1,
        ("3", "body"): 1,
    }
    assert (
        broker.call_names().count("connect") == broker.call_names().count("close") == 2
    )
    assert broker.calls(1)[1][-1] == "me-1"


def test_chunk_is_not_acked_when_write_fails(store, tmp_path):
    broker = FakeBroker(tmp_path / "broker", [[message(None)]])
    with pytest.raises(PySparkException, match="message_id"):
        ingest(store, ORDERS_OPTIONS, {"fake": broker}, 1)
    assert broker.call_names() == ["connect", "receive", "close"]


def test_ingest_fails_after_max_reconnects(store, tmp_path):
    broker = FakeBroker(tmp_path / "broker", [[]], outages=("connect",) * 9)
    with pytest.raises(PySparkException) as exc_info:
        ingest(store, ORDERS_OPTIONS, {"fake": broker}, 1, FAST_RETRY_LIMITS)
    assert BrokerUnavailable.caused(exc_info.value)
    assert len(broker.calls()) == FAST_RETRY_LIMITS.reconnects + 1


def test_publish_opens_one_connection_per_non_empty_partition(spark, tmp_path):
    broker = FakeBroker(tmp_path / "broker")
    publish_to_broker(
        spark.range(9, numPartitions=3).filter("id < 6"),
        ORDERS_OPTIONS,
        {"fake": broker},
    )
    assert broker.sent() == [("queue://orders", f"[{number}]") for number in range(6)]
    assert [broker.call_names(task) for task in (1, 2)] == [
        ["connect", "send", "send", "send", "close"],
        [],
    ]


def test_send_failure_fails_job_and_closes_client(spark, tmp_path):
    broker = FakeBroker(tmp_path / "broker", outages=("send",))
    with pytest.raises(PySparkException, match="outage during send"):
        publish_to_broker(
            spark.range(3, numPartitions=1), ORDERS_OPTIONS, {"fake": broker}
        )
    assert broker.call_names() == ["connect", "failed", "close"]


def test_stream_does_not_resend_completed_batch(spark, tmp_path, folder):
    broker = FakeBroker(tmp_path / "broker")
    spark.range(2, numPartitions=1).write.parquet(str(tmp_path / "rows"))
    stream_df = stream_files(spark, str(tmp_path / "rows"), "id bigint")
    options = ORDERS_OPTIONS | {"topic": "t"}
    with crash_after_each_batch(), pytest.raises(StreamingQueryException):
        BrokerPublisher(stream_df, options, {"fake": broker}, folder).catch_up()
    BrokerPublisher(stream_df, options, {"fake": broker}, folder).catch_up()
    assert broker.sent() == [("topic://t", "[0]"), ("topic://t", "[1]")]
    assert broker.calls()[0][-1] == "client000"


def test_live_receiver_replays_batch_after_handler_failure(spark, tmp_path, folder):
    providers = {
        "fake": FakeBroker(
            tmp_path / "broker", [[message("1"), message("2"), message("1")]]
        )
    }
    handled = []

    def handle_batch(batch_df, batch_id):
        handled.append((batch_id, collect_sorted_values(batch_df, "messageId")))

    with pytest.raises(SimulatedCrash):
        LiveReceiver(spark, ORDERS_ACK_OPTIONS, providers, crash, folder, 1).run(
            until_idle=True
        )
    LiveReceiver(spark, ORDERS_ACK_OPTIONS, providers, handle_batch, folder, 1).run(
        until_idle=True
    )
    assert handled == [(0, ["1", "2"])]


def test_live_receiver_does_not_ack_by_default_so_messages_are_redelivered(
    spark, tmp_path
):
    broker = FakeBroker(
        tmp_path / "broker", [[message("1"), message("2"), message("1")]]
    )
    for name in ("first", "second", "second"):
        receiver = LiveTableReceiver(
            spark,
            ORDERS_OPTIONS,
            {"fake": broker},
            str(tmp_path / name),
            1,
            FAST_RETRY_LIMITS,
        )
        receiver.run(until_idle=True)
        assert collect_sorted_values(receiver.delivered.read(), "messageId") == [
            "1",
            "2",
        ]
    assert (
        broker.call_names() == ["connect", "receive", "receive", "receive", "close"] * 3
    )


def test_non_durable_subscriber_receives_messages_published_during_batch(
    spark, tmp_path, folder
):
    news_topic, handled = FakeTopic(tmp_path), []

    def handle_batch(batch_df, batch_id):
        handled.extend(collect_sorted_values(batch_df, "messageId"))
        if len(handled) == 4:
            raise SimulatedCrash
        news_topic.publish(f"m{len(handled)}")

    options = NEWS_OPTIONS | {"readInterval": 50}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            LiveReceiver(spark, options, {"fake": news_topic}, handle_batch, folder).run
        )
        while not (news_topic.count("connected") or future.done()):
            time.sleep(0.05)
        # Let several receive calls time out before publishing the first message.
        time.sleep(0.2)
        news_topic.publish("m0")
        assert isinstance(future.exception(), SimulatedCrash)
    assert handled == ["m0", "m1", "m2", "m3"]
    assert news_topic.count("connected") == news_topic.count("closed") == 1

    replayed = {}

    def handle_replayed_batch(batch_df, batch_id):
        replayed[batch_id] = collect_sorted_values(batch_df, "messageId")

    LiveReceiver(
        spark, options, {"fake": news_topic}, handle_replayed_batch, folder
    ).run(until_idle=True)
    assert replayed == {3: ["m3"]}


def test_non_durable_subscriber_recovers_from_outages_beyond_task_reconnect_limit(
    spark, tmp_path, folder
):
    backlog = [message(str(n), queue="topic://news") for n in range(5)]
    handled = []
    broker = FakeBroker(
        tmp_path / "broker", [backlog], outages=("connect",) * 5 + ("acknowledge",)
    )

    def handle_batch(batch_df, batch_id):
        handled.extend(collect_sorted_values(batch_df, "messageId"))

    LiveReceiver(
        spark,
        NEWS_OPTIONS | {"readInterval": 50},
        {"fake": broker},
        handle_batch,
        folder,
        1,
        FAST_RETRY_LIMITS,
    ).run(until_idle=True)
    assert sorted(handled) == ["0", "1", "2", "3", "4"]


def test_non_durable_subscribers_require_free_core_and_nonzero_read_interval(
    spark, tmp_path, folder
):
    providers = {"fake": FakeTopic(tmp_path)}
    with pytest.raises(ValueError, match="no core"):
        LiveReceiver(
            spark,
            NEWS_OPTIONS,
            providers,
            print,
            folder,
            receivers=spark.sparkContext.defaultParallelism,
        )
    with pytest.raises(ValueError, match="readInterval"):
        LiveReceiver(
            spark, NEWS_OPTIONS | {"readInterval": 0}, providers, print, folder
        )


def test_durable_subscriber_connects_with_client_id(spark, tmp_path, folder):
    providers = {"fake": FakeBroker(tmp_path / "broker", [[]])}
    LiveReceiver(
        spark, NEWS_OPTIONS | {"clientId": "me"}, providers, print, folder
    ).run(until_idle=True)
    assert providers["fake"].calls()[:2] == [
        ["connect", None, None, None, "me"],
        ["receive", "topic://news", 1000],
    ]


def test_each_poll_reads_only_its_own_spool_and_deduplicates_across_polls(
    spark, tmp_path, folder
):
    backlog = [message(str(n), enqueued_at=at(minutes=n)) for n in (0, 1, 2, 3, 0)]
    providers = {"fake": FakeBroker(tmp_path / "broker", [backlog])}
    handled = []

    def handle_batch(batch_df, batch_id):
        handled.append(collect_sorted_values(batch_df, "messageId"))
        assert all(
            f"/spools/{batch_id}/" in path or "/seen/" in path
            for path in batch_df.inputFiles()
        )

    single_message_limits = IngestLimits(chunk_messages=1, max_chunks=1)
    LiveReceiver(
        spark,
        ORDERS_ACK_OPTIONS,
        providers,
        handle_batch,
        folder,
        1,
        single_message_limits,
    ).run(until_idle=True)
    assert handled == [["0"], ["1"], ["2"], ["3"], []]
    assert not list(Path(folder, "spools").iterdir())


def test_ingest_into_sealed_store_fails_without_ack(store, tmp_path):
    broker = FakeBroker(tmp_path / "broker", [[message("1")]])
    store.seal()
    with pytest.raises(PySparkException, match="sealed"):
        ingest(store, ORDERS_OPTIONS, {"fake": broker}, 1)
    assert "acknowledge" not in broker.call_names()


def test_ingest_rejects_max_chunks_without_ack_and_local_storage_on_cluster(
    store, tmp_path
):
    providers = {"fake": FakeBroker(tmp_path / "broker", [[message("1")]])}
    with pytest.raises(ValueError, match="max_chunks"):
        ingest(
            store,
            ORDERS_OPTIONS | {"acknowledge": False},
            providers,
            1,
            replace(FAST_RETRY_LIMITS, max_chunks=1),
        )
    cluster_patch = patch("queueframe.broker.executors.is_local", return_value=False)
    with cluster_patch, pytest.raises(ValueError, match="own disk"):
        ingest(store, ORDERS_OPTIONS, providers, 1)
    assert not providers["fake"].calls()


def test_read_live_queue_consumes_messages_only_when_ack_is_enabled(spark, tmp_path):
    providers = {
        "fake": FakeBroker(
            tmp_path / "broker", [[message("1"), message("2"), message("1")]]
        )
    }
    option_sets = [
        ORDERS_OPTIONS,
        ORDERS_OPTIONS | {"Acknowledge": "true"},
        ORDERS_OPTIONS,
    ]
    result_dfs = [
        read_live_queue(spark, options, providers, 1) for options in option_sets
    ]
    assert [collect_sorted_values(df, "messageId") for df in result_dfs] == [
        ["1", "2"],
        ["1", "2"],
        [],
    ]


def test_publish_batch_skips_duplicate_and_stale_batch_ids(spark, tmp_path, folder):
    broker = FakeBroker(tmp_path / "broker")
    options = {"connection": "fake", "topic": "t"}
    batches = [
        (batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        for batch_id in (0, 0, 2, 1)
    ]
    sent = [
        publish_batch_to_broker(df, options, {"fake": broker}, folder, batch_id)
        for batch_id, df in batches
    ]
    assert sent == [True, False, True, False]
    assert broker.sent() == [("topic://t", "[0]"), ("topic://t", "[2]")]


def test_broker_publisher_logs_batch_preview(spark, tmp_path, folder, caplog):
    caplog.set_level(logging.INFO, "queueframe")
    spark.range(7, 8, numPartitions=1).write.parquet(str(tmp_path / "rows"))
    stream_df = stream_files(spark, str(tmp_path / "rows"), "id bigint")
    BrokerPublisher(
        stream_df, ORDERS_OPTIONS, {"fake": FakeBroker(tmp_path / "broker")}, folder
    ).catch_up()
    assert "Batch 0\n  '[7]'" in caplog.text


def test_live_relay_recovers_from_source_and_target_outages(
    spark, tmp_path, folder, caplog
):
    backlog = [
        message("1", "a"),
        message("2", None),
        message("blob", None, body_kind="bytes"),
    ]
    source = FakeBroker(
        tmp_path / "source", [backlog], outages=("connect",) * 4 + ("acknowledge",)
    )
    target = FakeBroker(tmp_path / "target", outages=("connect",))
    providers = {"fake": source, "target": target}
    target_options = {"connection": "target", "topic": "out"}
    relay = LiveRelay(
        spark, ORDERS_OPTIONS, target_options, providers, folder, 1, FAST_RETRY_LIMITS
    )
    relay.run(until_idle=True)
    assert target.sent() == [
        ("topic://out", "[a,null,null,1,queue://orders]"),
        ("topic://out", "[null,null,null,2,queue://orders]"),
    ]
    assert collect_sorted_values(relay.quarantine.read(), "message_id") == ["blob"]
    assert "source broker is unavailable" in caplog.text
    assert "target is unavailable" in caplog.text


def test_live_relay_fails_fast_on_non_retryable_error(spark, tmp_path, folder):
    providers = {"fake": FakeBroker(tmp_path / "broker", [[message(None)]])}
    relay = LiveRelay(
        spark,
        ORDERS_OPTIONS,
        {"connection": "fake", "topic": "out"},
        providers,
        folder,
        1,
    )
    fail_on_retry = patch(
        "queueframe.broker.receiver.log.warning",
        side_effect=AssertionError("taken for an outage"),
    )
    with fail_on_retry, pytest.raises(PySparkException, match="message_id"):
        relay.run()
