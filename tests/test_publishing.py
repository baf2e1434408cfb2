"""Tests for publishing batch and streaming DataFrames to a message store."""

from __future__ import annotations

import logging

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from queueframe import (
    RoutingPublisher,
    StreamPublisher,
    TableReceiver,
    publish,
    queue,
    topic,
)
from queueframe.sinks.publish import OverwriteNotSupportedError
from queueframe.sinks.replay_guard import ReplayGuard
from queueframe.sources.tables import SCHEMAS
from queueframe.storage.file_stream import stream_files
from tests.support import (
    crash_after_each_batch,
    frame,
    collect_rows,
    collect_sorted_values,
)


@pytest.fixture
def numbers(spark, tmp_path):
    """Return a stream of two micro-batches, each containing the rows 0, 0 and 1."""
    path = str(tmp_path / "numbers")
    for _ in range(2):
        frame(spark, [(0,), (0,), (1,)], "n int").coalesce(1).write.mode(
            "append"
        ).parquet(path)
    return stream_files(spark, path, "n int", max_files=1)


def test_publish_rejects_invalid_arguments_before_evaluating_rows(spark, store):
    failing_df = spark.range(1).select(F.raise_error("computed"))
    with pytest.raises(ValueError, match="'queue' is required"):
        publish(failing_df, store, {"topic": "t"})
    with pytest.raises(OverwriteNotSupportedError):
        publish(failing_df, store, {"queue": "q"}, "Overwrite")
    with pytest.raises(ValueError, match="Unknown save mode"):
        publish(failing_df, store, {"queue": "q"}, "upsert")


def test_publishes_each_row_with_unique_message_id(spark, store):
    df = spark.range(20, numPartitions=3).selectExpr("'same'")
    for mode in ("append", "ignore", "error"):
        assert publish(df, store, {"queue": "q"}, mode).count() == 20
    messages_df = store.messages(queue("q"))
    assert collect_rows(
        messages_df, "content", "correlation_id", "jms_type", "body_kind"
    ) == {("[same]", None, None, "text"): 60}
    message_ids = collect_sorted_values(messages_df, "message_id")
    assert len(set(message_ids)) == 60
    assert all(message_id.startswith("ID:") for message_id in message_ids)


def test_replayed_batch_is_delivered_downstream_exactly_once(store, numbers, folder):
    with crash_after_each_batch(), pytest.raises(StreamingQueryException):
        StreamPublisher(numbers, store, {"queue": "q"}, folder).catch_up()
    downstream = TableReceiver(store, {"queue": "q"}).catch_up()
    StreamPublisher(numbers, store, {"queue": "q"}, folder).catch_up()
    assert collect_rows(downstream.catch_up().delivered.read(), "content") == {
        ("[0]",): 4,
        ("[1]",): 2,
    }


def test_new_checkpoint_creates_new_writer_for_same_client_id(store, numbers):
    for _ in range(2):
        StreamPublisher(numbers, store, {"clientId": "same"}).catch_up()
    assert store.messages(topic("sample_topic")).count() == 12


def test_preview_logs_each_micro_batch(store, numbers, caplog):
    caplog.set_level(logging.INFO, "queueframe")
    StreamPublisher(numbers, store, {"topic": "t"}, preview=True).catch_up()
    assert "Batch 1\n  '[0]'\n  '[0]'\n  '[1]'" in caplog.text
    assert store.messages().count() == 6


def test_complete_mode_appends_and_skipped_batch_commits_state(store, numbers, folder):
    def make_publisher():
        return StreamPublisher(
            numbers.groupBy("n").count(),
            store,
            {"topic": "t"},
            folder,
            "complete",
            partition_by=["n"],
        )

    with crash_after_each_batch(), pytest.raises(StreamingQueryException):
        make_publisher().catch_up()
    make_publisher().catch_up()
    assert collect_sorted_values(store.messages(topic("t")), "content") == [
        "[0,2]",
        "[0,4]",
        "[1,1]",
        "[1,2]",
    ]


def test_routes_rows_without_destination_to_default_topic_and_warns(
    store, numbers, caplog
):
    routed_df = numbers.selectExpr(
        "n", "'' AS to_topic", "IF(n = 0, 'q', NULL) AS to_queue"
    )
    RoutingPublisher(routed_df, store).catch_up()
    assert collect_rows(store.messages(), "queue", "content") == {
        ("queue://q", "[0]"): 4,
        ("topic://sample_topic", "[1]"): 2,
    }
    assert "name no destination" in caplog.text


def test_replay_guard_resumes_from_last_committed_batch(spark, store, folder):
    def make_sink_log_df(*rows):
        return frame(
            spark, [("w", "client", *row) for row in rows], SCHEMAS["sink_rows"]
        )

    guard = ReplayGuard(store, topic("t"), folder)
    first_log_df = make_sink_log_df((1, 0, True, "a"), (2, 1, False, "b"))
    guard.write(first_log_df)
    guard.write(first_log_df)
    assert set(collect_rows(guard.positions())) == {("w", 0)}
    guard.write(
        make_sink_log_df((3, 0, True, "replayed"), (4, 1, True, "b"), (4, 1, True, "b"))
    )
    assert set(collect_rows(guard.written())) == {("w", 0, "a", 1), ("w", 1, "b", 2)}
    assert set(collect_rows(guard.positions())) == {("w", 1)}
