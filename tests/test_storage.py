"""Tests for idempotent table writes and the message store."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from queueframe.destinations import ALL_QUEUES, queue, topic
from queueframe.plans import narrowing
from queueframe.plans.extent import TimeCoverage
from queueframe.storage.append_table import AppendTable
from queueframe.storage.batch_marks import BatchMarkers
from queueframe.storage.files import HadoopFileSystem
from queueframe.storage.merge_table import MergeTable
from queueframe.storage.quarantine import NOT_TEXT, Quarantine
from queueframe.storage.store import MessageStore
from queueframe.storage.workspace import run_in_parallel, get_checkpoint_dir
from queueframe.streaming.ledger import Ledger
from tests.support import (
    SimulatedCrash,
    at,
    frame,
    message,
    collect_rows,
    collect_sorted_values,
)


def make_bodies_df(spark, *contents):
    return frame(spark, [(content,) for content in contents], "content string")


def fail_after_moves(max_moves):
    """Patch ``HadoopFileSystem.move`` to fail after moves to ``max_moves`` distinct targets."""
    original_move = HadoopFileSystem.move
    attempted_targets = []

    def move_or_fail(fs, source, target):
        attempted_targets.append(target)
        if attempted_targets.index(target) >= max_moves:
            raise SimulatedCrash
        original_move(fs, source, target)

    return patch.object(HadoopFileSystem, "move", move_or_fail)


def test_named_part_append_is_idempotent_and_readable_as_plain_parquet(spark, folder):
    table = AppendTable(spark, folder, "id bigint")
    assert table.read().isEmpty()
    assert [table.append(spark.range(2), part) for part in (0, 0, 1)] == [
        True,
        False,
        True,
    ]
    assert (
        collect_sorted_values(table.read(), "id")
        == collect_sorted_values(spark.read.parquet(folder), "id")
        == [0, 0, 1, 1]
    )
    assert collect_sorted_values(table.read(parts=[1]), "id") == [0, 1]


def test_failed_write_leaves_no_data_files(spark, folder):
    table = AppendTable(spark, folder, "id bigint")
    with pytest.raises(PySparkException):
        table.append(spark.range(100).filter("assert_true(id < 90) IS NULL"), 0)
    assert not table.contains(0)
    assert not list(Path(folder).rglob("*.parquet"))


def test_retry_of_partial_append_writes_missing_partitions(spark, folder):
    table = AppendTable(spark, folder, "id bigint, key bigint", ["key"])
    df = spark.range(9).withColumn("key", F.col("id") % 3)
    with fail_after_moves(1), pytest.raises(SimulatedCrash):
        table.append(df, 0)
    assert (table.contains(0), table.read().count()) == (False, 3)
    table.append(df, 0)
    assert collect_sorted_values(table.read(), "id") == list(range(9))
    assert collect_sorted_values(table.read(partitions=["1"]), "id") == [1, 4, 7]


def test_merge_table_skips_replayed_batches_and_compacts_parts(spark, folder):
    table = MergeTable(
        spark,
        folder,
        "key bigint, total bigint",
        lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
    )
    for batch_id in (0, 1, 1, 2, 3, 0, 5, 6, 7):
        table.merge(
            frame(spark, [(0, 1), (batch_id, 10)], "key bigint, total bigint"), batch_id
        )
    assert dict(collect_rows(table.read()).keys()) == {
        0: 17,
        1: 10,
        2: 10,
        3: 10,
        5: 10,
        6: 10,
        7: 10,
    }
    assert len(list(Path(folder).glob("part=*"))) - len(table.superseded()) <= 3


def test_ledger_prunes_day_partitions_and_excludes_current_batch(spark, folder):
    ledger = Ledger(spark, folder, "message_id string", "enqueued_at")
    ledger.record(
        frame(spark, [message(str(day), enqueued_at=at(days=day)) for day in range(5)]),
        0,
    )
    batch_df = frame(spark, [message("new", enqueued_at=at(days=2))])
    ledger.record(batch_df, 1)
    pruned_df = ledger.before(1, TimeCoverage(batch_df))
    assert collect_sorted_values(pruned_df, "message_id") == ["2"]
    assert all("day=2024-01-13" in path for path in pruned_df.inputFiles())
    assert collect_sorted_values(
        ledger.before(1, TimeCoverage(batch_df, margin_us=86_400_000_000)), "message_id"
    ) == ["1", "2", "3"]


def test_ledger_prunes_same_day_batches_outside_time_range(spark, folder):
    ledger = Ledger(spark, folder, "message_id string", "enqueued_at")
    batch_dfs = [
        frame(spark, [message(str(n), enqueued_at=at(minutes=n))]) for n in range(4)
    ]
    for batch_id, batch_df in enumerate(batch_dfs):
        ledger.record(batch_df, batch_id, TimeCoverage(batch_df))
    pruned_df = ledger.before(4, TimeCoverage(batch_dfs[1]))
    assert (
        collect_sorted_values(pruned_df, "message_id"),
        len(pruned_df.inputFiles()),
    ) == (["1"], 1)
    assert [ledger.has(batch_id) for batch_id in (0, 3, 4, 30)] == [
        True,
        True,
        False,
        False,
    ]


def test_finds_last_completed_batch_across_marker_directories(spark, folder):
    markers = BatchMarkers(spark, folder)
    for batch_id in (998, 999, 1000, 10_000):
        markers.start(batch_id)
    for batch_id in (999, 1000):
        markers.complete(batch_id)
    assert (markers.last_completed(), markers.broken_off()) == (1000, [10_000])


def test_single_destination_read_scans_only_its_partition(spark, store):
    destinations = ["queue://a", "queue://A", "queue://a.b", "topic://a"]
    store.land(
        frame(
            spark,
            [message(destination, queue=destination) for destination in destinations],
        )
    )
    assert collect_sorted_values(store.messages(queue("a")), "queue") == ["queue://a"]
    assert len(store.messages(queue("a")).inputFiles()) == 1
    assert collect_sorted_values(store.messages(queue("a.>")), "queue") == [
        "queue://a.b"
    ]
    assert store.messages(ALL_QUEUES).count() == 3


def test_ack_lookup_returns_only_candidates_for_batch(spark, store):
    daily_messages = [message(str(day), enqueued_at=at(days=day)) for day in range(4)]
    store.acknowledge(frame(spark, daily_messages[:3]), destination=queue("orders"))
    store.acknowledge(frame(spark, daily_messages[3:]).select("message_id", "queue"))
    batch_coverage = TimeCoverage(frame(spark, [daily_messages[1], daily_messages[3]]))
    assert collect_sorted_values(
        store.acks_of(batch_coverage, queue("orders")), "message_id"
    ) == ["1", "3"]
    with patch.object(narrowing, "BROADCAST_KEYS", 0):
        assert collect_sorted_values(
            store.acks_of(batch_coverage, queue("orders")), "message_id"
        ) == ["1", "3"]
        first_day_coverage = TimeCoverage(frame(spark, daily_messages[:1]))
        assert collect_sorted_values(
            store.acks_of(first_day_coverage, queue("orders")), "message_id"
        ) == ["0", "3"]


def test_ack_lookup_skips_file_listing_for_earlier_days(spark, store):
    daily_dfs = [
        frame(spark, [message(str(day), enqueued_at=at(days=day))]) for day in range(4)
    ]
    for batch_id, batch_df in enumerate(
        [*daily_dfs[:3], daily_dfs[0].union(daily_dfs[3]), daily_dfs[0].limit(0)]
    ):
        store.acknowledge(
            batch_df,
            f"writer.{batch_id}",
            queue("orders"),
            within=TimeCoverage(batch_df),
        )
    listed_paths = []
    original_glob = HadoopFileSystem.glob
    with patch.object(
        HadoopFileSystem,
        "glob",
        lambda fs, pattern: listed_paths.extend(matches := original_glob(fs, pattern))
        or matches,
    ):
        assert collect_sorted_values(
            store.acks_of(TimeCoverage(daily_dfs[2]), queue("orders")), "message_id"
        ) == ["2"]
    assert sorted(
        path.rpartition("part=")[2] for path in listed_paths if "part=" in path
    ) == ["writer.2", "writer.3"]
    assert collect_sorted_values(
        store.acks_of(TimeCoverage(daily_dfs[0]), queue("orders")), "message_id"
    ) == ["0", "0"]
    assert collect_sorted_values(store.acks(), "message_id") == [
        "0",
        "0",
        "1",
        "2",
        "3",
    ]
    assert not list(Path(store.root).rglob("part=writer.4"))


def test_quarantine_writes_no_part_for_empty_batch(spark, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path))
    binary_df = frame(spark, [message("blob", None, body_kind="bytes")])
    quarantine.add(binary_df.filter("content IS NOT NULL"), NOT_TEXT, 0)
    assert quarantine.read().isEmpty()
    for _ in range(2):
        quarantine.add(binary_df, NOT_TEXT, 1)
    assert collect_sorted_values(quarantine.read(), "message_id") == ["blob"]
    assert [path.name for path in tmp_path.rglob("part=*")] == ["part=1"]


def test_writer_task_assigns_sequence_numbers_to_routed_messages(spark, store):
    store.send(
        spark.range(8, numPartitions=4).selectExpr(
            "string(id) AS content", "'queue://a' AS queue"
        )
    )
    producer_ids, sequence_numbers = zip(
        *(
            message_id.rsplit(":", 1)
            for message_id in collect_sorted_values(store.messages(), "message_id")
        ),
        strict=True,
    )
    assert (len(set(producer_ids)), sorted(map(int, sequence_numbers))) == (
        1,
        list(range(1, 9)),
    )


def test_writer_skips_batches_up_to_last_committed_id_after_restart(spark, store):
    send_results = [
        MessageStore(spark, store.root).send(
            make_bodies_df(spark, str(batch_id)), topic("t"), "writer", batch_id
        )
        for batch_id in (-1, 0, 1, 1, 0, 2)
    ]
    assert send_results == [False, True, True, False, False, True]
    assert store.send(make_bodies_df(spark, "0"), topic("t"), "other writer", 0)
    assert collect_sorted_values(store.messages(), "content") == ["0", "0", "1", "2"]


def test_retry_of_partial_batch_writes_only_missing_rows(spark, store):
    outgoing_df = frame(
        spark,
        [
            (f"queue://{name}", content, {"k": content})
            for name in "abc"
            for content in ("same", "same", None)
        ],
        "queue string, content string, properties map<string,string>",
    )
    with fail_after_moves(1), pytest.raises(SimulatedCrash):
        store.send(outgoing_df, writer="writer")
    assert (store.last_batch_id("writer"), store.messages().count()) == (-1, 3)
    retry_df = outgoing_df.union(outgoing_df.filter("content IS NULL"))
    store.send(retry_df, writer="writer")
    assert collect_rows(store.messages(), *outgoing_df.columns) == collect_rows(
        retry_df
    )
    assert len(set(collect_sorted_values(store.messages(), "message_id"))) == 12


def test_store_supports_concurrent_writers(spark, store):
    run_in_parallel(
        spark,
        *[
            lambda: store.send(
                spark.range(50).selectExpr("string(id) AS content"), queue("q")
            )
        ]
        * 4,
    )
    assert store.messages().select("message_id").distinct().count() == 200


def test_send_rejects_wildcard_destination(spark, store):
    with pytest.raises(ValueError, match="wildcard"):
        store.send(make_bodies_df(spark, "x"), ALL_QUEUES)


def test_cluster_requires_configured_checkpoint_dir():
    def make_fake_session(checkpoint_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context,
            conf=SimpleNamespace(get=lambda _key, _default: checkpoint_dir),
        )

    assert get_checkpoint_dir(make_fake_session("hdfs:///shared/")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session(None))
