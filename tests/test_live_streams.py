"""Tests for live subscribers, backpressure and streaming DataFrames using fake broker clients."""

from __future__ import annotations

import time
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from queueframe import (
    LiveReceiver,
    LiveStream,
    LiveTableReceiver,
    Quarantine,
    read_live_queue,
    read_live_stream,
)
from queueframe.broker.client import Backoff
from queueframe.broker.executors import TaskLost, mark, sum_over_tasks
from queueframe.broker.ingest import IngestLimits, StopSignal
from queueframe.messages import ENVELOPE_COLUMNS
from tests.fake_broker import FakeBroker, FakeTopic
from tests.support import (
    SimulatedCrash,
    at,
    crash,
    wait_until,
    message,
    collect_rows,
    collect_sorted_values,
)

ORDERS_OPTIONS = {"connection": "fake", "queue": "orders", "readInterval": 50}
NEWS_OPTIONS = {"connection": "fake", "topic": "news", "readInterval": 50}
FAST_RETRY_LIMITS = IngestLimits(
    backoff=Backoff(first_seconds=0.01, longest_seconds=0.05)
)


def delivered(receiver):
    return collect_sorted_values(receiver.delivered.read(), "messageId")


def count_stored_bytes(folder):
    files = [
        path
        for name in ("inbox", "spools")
        for path in Path(folder, name).rglob("[!.]*.parquet")
    ]
    return sum(int(path.name.split(".")[-2]) for path in files)


def test_subscribers_stay_connected_and_only_durable_receives_missed_messages(
    spark, tmp_path, caplog
):
    topic = FakeTopic(tmp_path)
    options = NEWS_OPTIONS | {"clientId": "me", "acknowledge": True}
    durable = LiveTableReceiver(
        spark, options, {"fake": topic}, str(tmp_path / "durable")
    )
    assert "not durable" not in caplog.text
    non_durable = LiveTableReceiver(
        spark, NEWS_OPTIONS, {"fake": topic}, str(tmp_path / "anonymous")
    )
    assert "not durable" in caplog.text

    def publish_and_wait(*message_ids):
        topic.publish(*message_ids)
        wait_until(
            lambda: message_ids[-1] in delivered(durable)
            and message_ids[-1] in delivered(non_durable)
        )

    topic.publish("too early")
    with durable, non_durable:
        wait_until(lambda: topic.count("connected") == 2)
        publish_and_wait("blob", "m1")
        publish_and_wait("m2")
        assert (topic.count("connected"), topic.count("closed")) == (2, 0)
    topic.publish("m3")
    with durable, non_durable:
        wait_until(lambda: topic.count("connected") == 4)
        publish_and_wait("m4")
    assert (delivered(durable), delivered(non_durable)) == (
        ["m1", "m2", "m3", "m4"],
        ["m1", "m2", "m4"],
    )
    assert [
        collect_sorted_values(receiver.quarantine.read(), "message_id")
        for receiver in (durable, non_durable)
    ] == [["blob"]] * 2
    assert topic.count("closed") == 4


def test_listeners_across_application_must_leave_one_core_free(spark, tmp_path, folder):
    topic = FakeTopic(tmp_path)
    max_receivers = spark.sparkContext.defaultParallelism - 1
    with LiveTableReceiver(spark, NEWS_OPTIONS, {"fake": topic}, f"{folder}/first"):
        wait_until(lambda: topic.count("connected"))
        with pytest.raises(ValueError, match="no core"):
            LiveTableReceiver(
                spark, NEWS_OPTIONS, {"fake": topic}, f"{folder}/second", max_receivers
            )
    LiveTableReceiver(
        spark, NEWS_OPTIONS, {"fake": topic}, f"{folder}/second", max_receivers
    )


def test_receiver_failure_closes_all_clients(spark, tmp_path, folder):
    broker = FakeBroker(tmp_path / "broker", [[], [message(None)], []], patient=True)
    with pytest.raises(PySparkException, match="message_id"):
        LiveTableReceiver(spark, ORDERS_OPTIONS, {"fake": broker}, folder, 3).run()
    assert [broker.call_names(task)[-1] for task in range(3)] == ["close"] * 3


def test_single_receiver_error_propagates_without_task_failure_or_retry(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "lone receiver")
    try:
        with pytest.raises(PySparkException, match="ZeroDivisionError"):
            sum_over_tasks(spark, 1, lambda task: 1 // task)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()

    def get_job_statuses():
        return {
            tracker.getJobInfo(job_id).status
            for job_id in tracker.getJobIdsForGroup("lone receiver")
        }

    wait_until(lambda: get_job_statuses() == {"SUCCEEDED"}, seconds=5)


@pytest.mark.parametrize("stay_connected", [False, True])
def test_receiver_killed_before_ack_is_restarted(
    spark, tmp_path, folder, stay_connected
):
    broker = FakeBroker(
        tmp_path / "broker",
        [[message("1"), message("2")]],
        deaths=("receive", "acknowledge"),
    )
    options = ORDERS_OPTIONS | {"acknowledge": True}
    receiver = LiveTableReceiver(
        spark, options, {"fake": broker}, folder, 1, FAST_RETRY_LIMITS, stay_connected
    )
    receiver.run(until_idle=True)
    assert delivered(receiver) == ["1", "2"]
    # A polling receiver connects once more to detect that the queue is idle.
    last_poll = [] if stay_connected else ["connect", "close"]
    expected_calls = [
        "connect",
        "failed",
        "connect",
        "failed",
        "connect",
        "acknowledge",
        "close",
        *last_poll,
    ]
    assert [name for name in broker.call_names() if name != "receive"] == expected_calls


def test_run_fails_when_process_crashes_exceed_reconnect_limit(spark, tmp_path, folder):
    broker = FakeBroker(tmp_path / "broker", [[]], deaths=("receive",) * 99)
    with pytest.raises(TaskLost):
        LiveTableReceiver(
            spark,
            ORDERS_OPTIONS,
            {"fake": broker},
            folder,
            1,
            IngestLimits(reconnects=1),
        ).run()
    assert broker.call_names().count("connect") == 2


def test_receivers_restart_after_unexpected_stop(spark, tmp_path, folder):
    topic = FakeTopic(tmp_path)
    options = NEWS_OPTIONS | {"clientId": "me", "acknowledge": True}
    with patch(
        "queueframe.broker.listener.StopSignal", side_effect=StopSignal
    ) as stop_signal_spy:
        with LiveTableReceiver(spark, options, {"fake": topic}, folder) as receiver:
            wait_until(lambda: topic.count("connected"))
            mark(*stop_signal_spy.call_args.args)
            wait_until(lambda: topic.count("closed"))
            topic.publish("later")
            wait_until(lambda: delivered(receiver) == ["later"])
    assert (topic.count("connected"), topic.count("closed")) == (2, 2)


@pytest.mark.parametrize("stay_connected", [False, True])
def test_backpressure_applies_during_each_sink_outage_without_data_loss(
    spark, tmp_path, folder, stay_connected
):
    backlogs = [
        [message(f"{task}-{n:02}", "é" * 5) for n in range(18)] for task in range(2)
    ]
    backlogs[0] += [backlogs[1][0], message("blob", None, body_kind="bytes")]
    broker = FakeBroker(tmp_path / "broker", backlogs, patient=True)
    byte_limit = 50
    ids_by_batch, stored_sizes, attempts = {}, [], []

    def write_batch(envelopes, batch_id):
        attempts.append(batch_id)
        stored_sizes.append(count_stored_bytes(folder))
        if batch_id in (0, 2) and attempts.count(batch_id) <= 3:
            raise ConnectionError("the target is down")
        ids_by_batch[batch_id] = collect_sorted_values(envelopes, "messageId")

    options = ORDERS_OPTIONS | {"acknowledge": True, "maxUnhandledBytes": byte_limit}
    receiver = LiveReceiver(
        spark,
        options,
        {"fake": broker},
        write_batch,
        folder,
        2,
        FAST_RETRY_LIMITS,
        stay_connected,
    )
    receiver.run(until_idle=True)
    assert byte_limit < max(stored_sizes) <= 2 * byte_limit + 2 * 10
    assert sorted(sum(ids_by_batch.values(), [])) == [
        f"{task}-{n:02}" for task in range(2) for n in range(18)
    ]
    assert collect_sorted_values(receiver.quarantine.read(), "message_id") == ["blob"]
    assert not [
        *Path(folder, "inbox").rglob("*.parquet"),
        *Path(folder, "spools").iterdir(),
    ]
    assert broker.call_names().count("connect") == broker.call_names().count("close")


def test_zero_byte_limit_and_orphaned_file_do_not_stall_receiver(
    spark, tmp_path, folder
):
    orphaned_file = Path(
        folder, "inbox/messages/destination=d/part=p/.chunk.500.parquet"
    )
    orphaned_file.parent.mkdir(parents=True)
    orphaned_file.touch()
    broker = FakeBroker(
        tmp_path / "broker",
        [[message("1", None), message("2", "x" * 99), message("3")]],
    )
    options = ORDERS_OPTIONS | {"acknowledge": True, "maxUnhandledBytes": 0}
    receiver = LiveTableReceiver(spark, options, {"fake": broker}, folder, 1)
    receiver.run(until_idle=True)
    assert delivered(receiver) == ["1", "2", "3"]


def test_messages_from_previous_run_are_processed_and_retained_outside_backlog(
    spark, tmp_path, folder
):
    providers = {
        "fake": FakeBroker(tmp_path / "broker", [[message("1"), message("2")]])
    }
    options = ORDERS_OPTIONS | {"acknowledge": True, "maxUnhandledBytes": 1}
    with pytest.raises(SimulatedCrash):
        LiveReceiver(spark, options, providers, crash, folder, 1).run()
    receiver = LiveTableReceiver(spark, options, providers, folder, 1)
    receiver.run(until_idle=True)
    assert delivered(receiver) == ["1", "2"]
    assert (receiver.handled_spools(), count_stored_bytes(folder)) == (
        [f"{folder}/kept/0"],
        0,
    )


def test_consuming_read_quarantines_non_text_messages(spark, tmp_path, folder):
    providers = {
        "fake": FakeBroker(
            tmp_path / "broker",
            [[message("blob", None, body_kind="map"), message("1", "")]],
        )
    }
    df = read_live_queue(
        spark, ORDERS_OPTIONS | {"acknowledge": True}, providers, 1, folder=folder
    )
    calls = providers["fake"].calls()
    assert (
        collect_rows(df, "messageId", "content")
        == collect_rows(df, "messageId", "content")
        == {("1", ""): 1}
    )
    assert providers["fake"].calls() == calls
    assert collect_sorted_values(
        Quarantine(spark, f"{folder}/quarantine").read(), "message_id"
    ) == ["blob"]


@pytest.mark.parametrize(
    ("options", "schema"),
    [
        (ORDERS_OPTIONS, "content string"),
        ({"connection": "fake", "mqSrcType": "Queue", "mqSrcName": "orders"}, None),
        (ORDERS_OPTIONS | {"connection": "other"}, None),
    ],
)
def test_live_stream_rejects_invalid_arguments_before_connecting(
    spark, tmp_path, options, schema
):
    broker = FakeBroker(tmp_path / "broker")
    with pytest.raises(ValueError):
        read_live_stream(spark, options, {"fake": broker}, schema)
    assert not broker.calls()


def test_live_stream_receives_only_while_windowed_query_is_active(
    spark, tmp_path, folder
):
    backlog = [
        message(str(n), enqueued_at=at(hours=hour))
        for n, hour in enumerate((0, 0, 5, -9000))
    ]
    broker = FakeBroker(
        tmp_path / "broker",
        [[*backlog, backlog[0], message("blob", body_kind="map")]],
        patient=True,
    )
    stream_df = read_live_stream(
        spark, ORDERS_OPTIONS, {"fake": broker}, with_arrival=True, receivers=1
    )
    assert stream_df.columns == [*ENVELOPE_COLUMNS, "enqueued_at"]
    spark.readStream.format("rate").load().writeStream.format("noop").trigger(
        once=True
    ).start().awaitTermination()
    assert not broker.calls()

    counts = (
        stream_df.selectExpr("window(enqueued_at, '1 hour').start AS hour")
        .groupBy("hour")
        .count()
    )
    query = (
        counts.writeStream.outputMode("complete")
        .format("memory")
        .queryName("live_counts")
        .start()
    )
    try:
        expected = {(at(), 2): 1, (at(hours=5), 1): 1, (at(hours=-9000), 1): 1}
        wait_until(lambda: collect_rows(spark.table("live_counts")) == expected)
        assert "close" not in broker.call_names()
    finally:
        query.stop()
    wait_until(lambda: broker.call_names()[-1] == "close")
    time.sleep(0.3)
    assert [name for name in broker.call_names() if name != "receive"] == [
        "connect",
        "close",
    ]
    assert broker.calls()[1] == ["receive", "queue://orders", 50]


def test_file_sink_query_resumes_from_checkpoint(spark, tmp_path, folder):
    topic = FakeTopic(tmp_path)
    options = NEWS_OPTIONS | {"clientId": "me", "acknowledge": True}
    out = f"{folder}/out"
    with LiveStream(
        spark, options, {"fake": topic}, folder=f"{folder}/stream"
    ) as stream:
        for run in (1, 2):
            query = stream.frame.writeStream.option(
                "checkpointLocation", f"{folder}/position"
            ).start(out, "parquet")
            try:
                wait_until(lambda run=run: topic.count("connected") == run)
                topic.publish(f"during {run}")
                wait_until(
                    lambda run=run: f"during {run}" in delivered(stream.receiver)
                )
                query.processAllAvailable()
            finally:
                query.stop()
            wait_until(lambda run=run: topic.count("closed") == run)
            topic.publish(f"after {run}")
    assert collect_sorted_values(spark.read.parquet(out), "messageId") == [
        "after 1",
        "during 1",
        "during 2",
    ]


def test_available_now_trigger_drains_source_first(spark, tmp_path):
    broker = FakeBroker(tmp_path / "broker", [[message("1"), message("2")]])
    with LiveStream(
        spark, ORDERS_OPTIONS | {"acknowledge": True}, {"fake": broker}, receivers=1
    ) as stream:
        writer = stream.frame.writeStream.format("memory").queryName("available")
        writer.trigger(availableNow=True).start().awaitTermination()
        assert broker.call_names() == [
            "connect",
            "receive",
            "acknowledge",
            "receive",
            "close",
        ]
    assert collect_sorted_values(spark.table("available"), "messageId") == ["1", "2"]


def test_query_failure_in_first_batch_closes_clients(spark, tmp_path):
    broker = FakeBroker(tmp_path / "broker", [[message("1")]], patient=True)
    with LiveStream(spark, ORDERS_OPTIONS, {"fake": broker}, receivers=1) as stream:
        with pytest.raises(StreamingQueryException, match="SimulatedCrash"):
            stream.frame.writeStream.foreachBatch(crash).start().awaitTermination()
        wait_until(lambda: broker.call_names()[-1] == "close")


def test_receiver_error_fails_query_without_affecting_next_stream(
    spark, tmp_path, folder
):
    failing_broker, healthy_broker = (
        FakeBroker(tmp_path / str(name), [[message(name)]], patient=True)
        for name in (None, "1")
    )
    with pytest.raises(PySparkException), LiveStream(
        spark, ORDERS_OPTIONS, {"fake": failing_broker}, None, False, folder, 1
    ) as stream:
        query = stream.frame.writeStream.format("noop").start()
        wait_until(lambda: not query.isActive)
    assert "has stopped receiving" in str(query.exception())
    with LiveStream(
        spark, ORDERS_OPTIONS, {"fake": healthy_broker}, folder=folder, receivers=1
    ) as stream:
        query = stream.frame.writeStream.format("memory").queryName("mended").start()
        try:
            wait_until(
                lambda: collect_sorted_values(spark.table("mended"), "messageId")
                == ["1"]
            )
        finally:
            query.stop()
