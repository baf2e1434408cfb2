"""Tests for publishing batches to a live broker by batch ID: previews, replays and partial failure recovery."""

from __future__ import annotations

import logging
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from queueframe import BrokerPublisher, publish_batch_to_broker
from queueframe.broker.client import Broker, BrokerUnavailable
from queueframe.storage.file_stream import stream_files
from tests.fake_broker import FakeBroker

OUTPUT_OPTIONS = {"connection": "fake", "queue": "out"}


def get_sent_bodies(broker, task):
    return [call[2] for call in broker.calls(task) if call[0] == "send"]


def test_retry_resends_only_failed_partition(spark, tmp_path, folder):
    failing_broker, retry_broker, replay_broker = FakeBroker(
        tmp_path / "1", refused="[77]"
    ), *(FakeBroker(tmp_path / n) for n in "23")
    df = spark.range(100, numPartitions=2)
    with pytest.raises(PySparkException) as exc_info:
        publish_batch_to_broker(
            df, OUTPUT_OPTIONS, {"fake": failing_broker}, folder, 0, parts=12
        )
    assert BrokerUnavailable.caused(exc_info.value)
    assert [failing_broker.call_names(partition)[-1] for partition in range(12)] == [
        "close"
    ] * 12

    assert publish_batch_to_broker(
        df.orderBy(F.desc("id")),
        OUTPUT_OPTIONS,
        {"fake": retry_broker},
        folder,
        0,
        parts=5,
    )
    (failed_partition,) = (
        partition for partition in range(12) if retry_broker.calls(partition)
    )
    retried_bodies = get_sent_bodies(retry_broker, failed_partition)
    assert retried_bodies[: retried_bodies.index("[77]")] == get_sent_bodies(
        failing_broker, failed_partition
    )
    completed_bodies = [
        body
        for partition in range(12)
        if partition != failed_partition
        for body in get_sent_bodies(failing_broker, partition)
    ]
    assert sorted(completed_bodies + retried_bodies) == sorted(
        f"[{number}]" for number in range(100)
    )

    assert not publish_batch_to_broker(
        df, OUTPUT_OPTIONS, {"fake": replay_broker}, folder, 0
    )
    assert not replay_broker.folder.exists()


def test_partition_is_not_complete_until_client_closes(spark, tmp_path, folder):
    broker = FakeBroker(tmp_path / "broker", outages=("close",))
    df = spark.range(3, numPartitions=1)
    with pytest.raises(PySparkException, match="outage during close"):
        publish_batch_to_broker(df, OUTPUT_OPTIONS, {"fake": broker}, folder, 0)
    assert publish_batch_to_broker(df, OUTPUT_OPTIONS, {"fake": broker}, folder, 0)
    assert get_sent_bodies(broker, 0) == ["[0]", "[1]", "[2]"] * 2


def test_publish_logs_every_batch_and_removes_staged_files_on_completion(
    spark, tmp_path, folder, caplog
):
    caplog.set_level(logging.INFO, "queueframe")
    providers = {"fake": FakeBroker(tmp_path / "broker")}
    batches = [
        (0, spark.range(7, 8, numPartitions=1)),
        (0, spark.range(8, 9)),
        (1, spark.range(0)),
    ]
    assert [
        publish_batch_to_broker(df, OUTPUT_OPTIONS, providers, folder, batch_id)
        for batch_id, df in batches
    ] == [True, False, True]
    for expected_log in (
        "Batch 0\n  '[7]'",
        "Batch 0\n  '[8]'",
        "Batch 0 is skipped",
        "Batch 1 is empty",
    ):
        assert expected_log in caplog.text
    assert providers["fake"].call_names() == ["connect", "send", "close"]
    assert not list(Path(folder).rglob("*.parquet"))


def test_publish_batch_requires_destination(spark, tmp_path, folder):
    with pytest.raises(ValueError, match="'topic' and 'queue'"):
        publish_batch_to_broker(
            spark.range(1),
            {"connection": "fake"},
            {"fake": FakeBroker(tmp_path)},
            folder,
            0,
        )


def test_every_task_connects_with_writer_client_id(tmp_path):
    connections = []
    fake_broker = FakeBroker(tmp_path)
    providers = {
        "fake": lambda connection: connections.append(connection)
        or fake_broker(connection)
    }
    for task in (0, 3):
        with Broker.from_options(
            OUTPUT_OPTIONS | {"clientId": "me"}, providers
        ).connect(task):
            pass
    assert [(conn.client_id, conn.unique_id) for conn in connections] == [
        ("me", "me"),
        ("me", "me-3"),
    ]


def test_stateful_stream_preserves_state_across_batch_retry(spark, tmp_path, folder):
    source_path = str(tmp_path / "rows")
    broker = FakeBroker(tmp_path / "broker")
    spark.range(2).write.parquet(source_path)
    count_df = stream_files(spark, source_path, "id bigint").groupBy().count()
    with pytest.raises(StreamingQueryException, match="refusing"):
        BrokerPublisher(
            count_df,
            OUTPUT_OPTIONS,
            {"fake": FakeBroker(tmp_path / "down", refused="[2]")},
            folder,
            "update",
        ).catch_up()
    spark.range(3).write.mode("append").parquet(source_path)
    BrokerPublisher(
        count_df, OUTPUT_OPTIONS, {"fake": broker}, folder, "update"
    ).catch_up()
    assert get_sent_bodies(broker, 0) == ["[2]", "[5]"]
