"""Tests for delivery state tracking across three streams and for snapshot-based change data capture."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from queueframe import MessageStore, SnapshotPublisher
from queueframe.sinks.snapshots import open_balances, read_changes
from queueframe.sources.tables import SCHEMAS, stream_table, table_path
from queueframe.streaming.delivery_states import DeliveryStateTracker
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    at,
    crash,
    crash_after_each_batch,
    frame,
    message,
    collect_rows,
)

STREAM_TABLES = ("messages", "acks", "rollbacks")
TABLE_SCHEMA = "id int, total decimal(22,2), at timestamp"


def append_and_run_job(spark, folder, **rows_by_table):
    for name in STREAM_TABLES:
        table_dir = Path(table_path(folder, name))
        table_dir.mkdir(parents=True, exist_ok=True)
        if name in rows_by_table:
            pq.write_table(
                make_arrow_table(rows_by_table[name], SCHEMAS[name]),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )
    return DeliveryStateTracker(
        *(stream_table(spark, folder, name) for name in STREAM_TABLES), f"{folder}/job"
    ).catch_up()


def test_out_of_order_events_are_buffered_and_deduplicated(spark, folder):
    rollback = ("1", None, at(days=-400), None)
    job = append_and_run_job(
        spark,
        folder,
        acks=[("2", "a", at(days=2)), ("topic", "a", at())],
        rollbacks=[rollback, rollback],
    )
    assert (job.states().count(), job.unmatched().count()) == (0, 3)
    with crash_after_each_batch(), pytest.raises(StreamingQueryException):
        messages = [
            message("1"),
            message("2", None, body_kind="bytes"),
            message("topic", queue="topic://t"),
        ]
        append_and_run_job(
            spark,
            folder,
            messages=messages,
            rollbacks=[("1", "", at(days=-400), None), ("2", "a", at(), "e")],
        )
    messages = [message("1"), message("3")]
    job = append_and_run_job(
        spark,
        folder,
        messages=messages,
        acks=[("2", None, at(days=-1))],
        rollbacks=[rollback],
    )
    assert collect_rows(job.states().drop("queue")) == {
        ("1", "rolled_back", None, 2): 1,
        ("2", "acknowledged", at(days=-1), 1): 1,
        ("3", "waiting", None, 0): 1,
    }
    assert collect_rows(job.unmatched(), "message_id") == {("topic",): 1}


@pytest.fixture
def publisher(store, folder):
    return SnapshotPublisher(store, "totals", ["id"], folder)


def changes(publisher):
    schema = frame(publisher.store.spark, [], TABLE_SCHEMA).schema
    return collect_rows(
        read_changes(publisher.store.messages(publisher.destination), schema, ["id"])
    )


def test_publishes_only_changed_rows_using_null_safe_equality(spark, publisher):
    large_total = Decimal("12345678901234567890.01")
    timestamp = at(microseconds=1)
    initial_rows = [
        (1, None, None),
        (2, None, None),
        (3, large_total, timestamp),
        (None, Decimal(0), None),
    ]
    assert publisher.publish(frame(spark, initial_rows, TABLE_SCHEMA), 1)
    assert publisher.publish(
        frame(
            spark,
            [initial_rows[0], (3, None, timestamp), initial_rows[3], (4, None, None)],
            TABLE_SCHEMA,
        ),
        2,
    )
    assert not any(
        publisher.publish(frame(spark, [], TABLE_SCHEMA), run_id) for run_id in (1, 2)
    )
    assert changes(publisher) == {
        **{(1, key, "insert", *values): 1 for key, *values in initial_rows},
        (2, 2, "delete", None, None): 1,
        (2, 3, "update", None, timestamp): 1,
        (2, 4, "insert", None, None): 1,
    }
    assert [path.rpartition("/")[2] for path in publisher.superseded()] == ["1"]


@pytest.mark.parametrize("sent", [False, True])
def test_failed_run_is_recovered_from_its_snapshot_before_next_run(
    spark, publisher, sent
):
    snapshots = [
        frame(spark, [(1, Decimal(run_id), None)], TABLE_SCHEMA) for run_id in range(3)
    ]
    original_send = MessageStore.send
    publisher.publish(snapshots[0], 0)
    crash_on_send = patch.object(
        MessageStore,
        "send",
        lambda *args, **kwargs: crash(sent and original_send(*args, **kwargs)),
    )
    with crash_on_send, pytest.raises(SimulatedCrash):
        publisher.publish(snapshots[1], 1)
    assert collect_rows(publisher.last_published()) == collect_rows(snapshots[0])
    publisher.publish(snapshots[0], 2)
    expected = [
        (0, 1, "insert", 0, None),
        (1, 1, "update", 1, None),
        (2, 1, "update", 0, None),
    ]
    assert changes(publisher) == dict.fromkeys(expected, 1)


def test_duplicate_keys_and_schema_mismatch_are_rejected_before_publishing(
    spark, publisher
):
    with pytest.raises(ValueError, match="several rows"):
        publisher.publish(frame(spark, [(None, None, None)] * 2, TABLE_SCHEMA), 1)
    assert publisher.publish(frame(spark, [], TABLE_SCHEMA), 1)
    with pytest.raises(ValueError, match="columns"):
        publisher.publish(spark.range(1), 2)
    assert not changes(publisher)


def test_open_balances_include_rows_created_before_as_of_date_and_not_overdue(spark):
    as_of_date = date(2024, 1, 11)
    rows = [
        (1, None, as_of_date, at(microseconds=-1)),
        (1, Decimal(5), as_of_date, at()),
        (2, Decimal(5), date(2024, 1, 10), at(days=-1)),
        (2, Decimal(5), None, at(days=-1)),
        (None, Decimal(5), as_of_date, at(days=-1)),
    ]
    outbox_df = frame(
        spark,
        rows,
        "account_id bigint, amount decimal(12,2), due_on date, created_at timestamp",
    )
    assert collect_rows(open_balances(outbox_df, as_of_date)) == {(1, 1, None): 1}
