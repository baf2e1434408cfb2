"""Idempotency tests for jobs that copy, move or purge messages."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from queueframe import MessageStore, Quarantine, read_queue, topic
from queueframe.operators.body_kinds import body_kind_split
from queueframe.operators.dead_letters import (
    read_dead_letters,
    move_dead_letters,
    redrive,
    read_redriven_messages,
)
from queueframe.operators.lateness import late_message_split
from queueframe.operators.replay import archive_replay
from queueframe.operators.resends import resend_filter
from queueframe.operators.retention import purge, retention_purge
from queueframe.operators.wire_tap import wire_tap_sample
from queueframe.payloads.accounts import account_history
from queueframe.payloads.invoices import invoice_xml_ingest
from queueframe.sinks.outbox import outbox_publish_resume
from queueframe.sources.tables import SCHEMAS
from queueframe.storage.batch_marks import BatchMarkers
from queueframe.streaming.latest import account_changes_merge
from queueframe.streaming.orders import order_ingest
from queueframe.streaming.router import ContentRouter
from tests.support import (
    SimulatedCrash,
    at,
    crash,
    frame,
    message,
    collect_rows,
    run_sql,
    collect_sorted_values,
    write_tables,
)


@pytest.mark.parametrize(
    "job", [archive_replay, outbox_publish_resume, wire_tap_sample]
)
def test_rerun_does_not_duplicate_messages(spark, odd_data, store, job):
    job(spark, odd_data, store.root)
    first_run_ids = collect_sorted_values(store.messages(), "message_id")
    job(spark, odd_data, store.root)
    assert collect_sorted_values(store.messages(), "message_id") == first_run_ids != []
    assert store.acks().isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        account_history,
        body_kind_split,
        invoice_xml_ingest,
        late_message_split,
        resend_filter,
    ],
)
def test_rejects_output_folder_written_from_different_input(
    spark, tmp_path, folder, job
):
    data_dir = write_tables(tmp_path / "data", messages=[message("1")])
    job(spark, data_dir, folder)
    write_tables(tmp_path / "data", messages=[message("1"), message("2")])
    with pytest.raises(ValueError, match="other input"):
        job(spark, data_dir, folder)


def test_writers_resume_after_purge_without_duplicate_sends(spark, store, tmp_path):
    def make_content_df(*contents):
        return frame(spark, [(content,) for content in contents], "content string")

    store.send(make_content_df("a", "b"), topic("t"), "whole/writer", 0)
    with patch.object(BatchMarkers, "complete", crash), pytest.raises(SimulatedCrash):
        store.send(make_content_df("c"), topic("t"), "broken", 0)
    for name in ("first", "second"):
        purge(
            store, frame(spark, [], SCHEMAS["destinations"]), at(), str(tmp_path / name)
        )
        store = MessageStore(spark, str(tmp_path / name))
    assert not store.send(make_content_df("a", "b"), topic("t"), "whole/writer", 0)
    assert store.send(make_content_df("c", "d"), topic("t"), "broken", 0)
    assert collect_sorted_values(store.messages(), "content") == ["d"]


def test_dead_letters_are_copied_once_before_acknowledgement(spark, store):
    store.land(frame(spark, [message("stuck"), message("unlucky")]))
    failures = [
        (message_id, None, at(seconds=n), f"error {n}")
        for message_id, failure_count in (("stuck", 7), ("unlucky", 6))
        for n in range(failure_count)
    ]
    rollbacks = frame(spark, failures * 2, SCHEMAS["rollbacks"])
    with patch.object(MessageStore, "acknowledge", crash), pytest.raises(
        SimulatedCrash
    ):
        move_dead_letters(store, rollbacks)
    assert read_queue(store, {"queue": "orders"}).count() == 2
    for _ in range(2):
        move_dead_letters(store, rollbacks)
    assert collect_rows(read_dead_letters(store)) == {
        ("stuck", "queue://orders", "body", 7, "error 6"): 1
    }
    assert collect_sorted_values(store.acks(), "message_id") == ["stuck"]


def test_redrive_returns_matching_dead_letters_to_source_queues_once(spark, store):
    store.land(
        frame(
            spark,
            [message("fixed", "a", "queue://x", jms_type="t"), message("unfixed")],
        )
    )
    rollbacks = frame(
        spark,
        [(name, None, at(), name) for name in ("fixed", "unfixed")],
        SCHEMAS["rollbacks"],
    )
    move_dead_letters(store, rollbacks, max_failures=1)
    with patch.object(MessageStore, "acknowledge", crash), pytest.raises(
        SimulatedCrash
    ):
        redrive(store, condition="properties.last_error = 'fixed'")
    redrive(store, condition="properties.last_error = 'fixed'")
    assert collect_rows(read_redriven_messages(store)) == {
        ("fixed", "queue://x", "a", None, "t", "text"): 1
    }
    assert collect_sorted_values(read_queue(store, {"queue": ">"}), "queue") == [
        "queue://dead.letters",
        "queue://x",
    ]


def test_rerun_completes_interrupted_purge(spark, odd_data, store):
    with patch.object(MessageStore, "acknowledge", crash), pytest.raises(
        SimulatedCrash
    ):
        retention_purge(spark, odd_data, store.root)
    for _ in range(2):
        retained_ids = collect_sorted_values(
            retention_purge(spark, odd_data, store.root).filter("outcome = 'kept'"),
            "message_id",
        )
    assert collect_sorted_values(store.messages(), "message_id") == retained_ids != []
    original_acks = collect_rows(run_sql("SELECT DISTINCT * FROM acks", odd_data))
    assert (
        collect_rows(store.acks())
        == {ack: 1 for ack in original_acks if ack[0] in retained_ids}
        != {}
    )


def test_late_and_on_time_tables_contain_each_message_once(spark, odd_data, folder):
    late_message_split(spark, odd_data, folder)
    late, on_time = (
        collect_sorted_values(spark.read.parquet(f"{folder}/{name}"), "message_id")
        for name in ("late", "on_time")
    )
    assert late
    assert sorted(late + on_time) == sorted(
        run_sql("SELECT DISTINCT message_id FROM messages", odd_data)[0].to_pylist()
    )


def test_ingested_orders_are_acknowledged(spark, odd_data, folder):
    ingested_ids = collect_sorted_values(
        order_ingest(spark, odd_data, folder), "message_id"
    )
    assert (
        collect_sorted_values(
            MessageStore(spark, f"{folder}/store").acks(), "message_id"
        )
        == ingested_ids
        != []
    )


@pytest.mark.parametrize("job", [account_history, account_changes_merge])
def test_invalid_account_changes_are_quarantined_with_their_reason(
    spark, tmp_path, folder, job
):
    bodies = {
        "good": '{"op":"delete","account_id":1,"version":1}',
        "incomplete": '{"op":"delete"}',
        "malformed": "{",
    }
    changes = [
        message(name, body, "queue://accounts.changes") for name, body in bodies.items()
    ]
    job(spark, write_tables(tmp_path, messages=changes * 2), folder)
    quarantined_df = Quarantine(spark, f"{folder}/quarantine").read()
    assert collect_rows(quarantined_df, "reason", "content") == {
        ("incomplete", bodies["incomplete"]): 1,
        ("malformed", "{"): 1,
    }


def test_router_does_not_reroute_its_own_output(spark, store, folder):
    store.land(frame(spark, [message("1", queue="topic://loop")]))
    routes = frame(spark, [(1, "topic://loop", None, "loop", None)], SCHEMAS["routes"])
    for _ in range(2):
        ContentRouter(store.stream(), routes, store, folder).catch_up()
    assert store.messages(topic("loop")).count() == 2
