"""Tests that compaction rewrites a store's files without affecting its readers or writers."""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from queueframe import (
    LiveTableReceiver,
    MessageStore,
    Receiver,
    TableReceiver,
    ingest,
    read_queue,
    read_stream,
    topic,
)
from queueframe.plans.extent import TimeCoverage
from queueframe.storage.batch_marks import BatchMarkers
from queueframe.storage.compaction import CompactingTable
from queueframe.storage.files import HadoopFileSystem
from queueframe.streaming.ledger import Ledger
from tests.fake_broker import FakeBroker
from tests.support import (
    SimulatedCrash,
    at,
    crash,
    crash_after_each_batch,
    frame,
    message,
    remove_superseded,
    collect_rows,
    collect_sorted_values,
)

ORDERS_OPTIONS = {"queue": "orders"}
SPECIAL_CHARS_DESTINATION = "queue://büro/a=b%20c {x}"


def land(store, *messages):
    store.land(frame(store.spark, messages).coalesce(1))


def list_data_files(store):
    return sorted(Path(store.root).rglob("*.parquet"))


def make_bodies_df(spark, *contents):
    return frame(spark, [(content,) for content in contents], "content string")


def test_compaction_deduplicates_messages_and_acks_and_is_idempotent(spark, store):
    edge_case_messages = [
        message("null", None, SPECIAL_CHARS_DESTINATION, body_kind="bytes"),
        message("empty", "", properties={"k": None}),
    ]
    for number in range(3):
        land(store, message(str(number)), *edge_case_messages)
        acks = [(str(number), None, at()), ("not yet arrived", "", at())]
        store.acknowledge(
            frame(
                spark, acks, "message_id string, client_id string, acked_at timestamp"
            ).coalesce(1)
        )
    messages = collect_rows(store.messages())
    acks = collect_rows(store.acks())
    pre_compaction_df = store.messages()

    assert store.compact() == (9, 3)
    assert collect_rows(pre_compaction_df) == messages
    assert collect_rows(store.messages()) == dict.fromkeys(messages, 1)
    remove_superseded(store)
    files = list_data_files(store)
    assert (len(files), collect_rows(store.acks())) == (3, dict.fromkeys(acks, 1))
    assert {
        part.name for part in Path(store.root).glob("*/destination=*/**/part=*")
    } == {"part=merged_1"}
    assert (store.compact(), list_data_files(store), store.superseded()) == (
        (0, 0),
        files,
        [],
    )
    land(store, message("not yet arrived"))
    assert collect_sorted_values(read_queue(store, ORDERS_OPTIONS), "messageId") == [
        "empty"
    ]


def test_compacted_files_are_size_bounded_time_ordered_and_deterministic(
    spark, tmp_path, small_groups_count_as_large
):
    messages = [
        message(f"{n:03}", "x" * (n % 7 * 300), enqueued_at=at(seconds=n // 20))
        for n in range(120)
    ]
    layouts = []
    for num_appends in (1, 4):
        store = MessageStore(spark, str(tmp_path / str(num_appends)))
        for offset in range(num_appends):
            land(store, *messages[offset::num_appends], *[messages[5]] * 50)
        store.compact(file_bytes=20_000)
        remove_superseded(store)
        tables = [
            pq.ParquetFile(path).read().to_pydict() for path in list_data_files(store)
        ]
        assert all(sum(map(len, table["content"])) <= 20_000 + 1800 for table in tables)
        layouts.append([sorted(table["message_id"]) for table in tables])
    assert layouts[0] == layouts[1]
    assert (len(layouts[0]), sum(layouts[0], [])) == (
        6,
        [row["message_id"] for row in messages],
    )


def test_incremental_compaction_skips_full_files_and_deduplicates_against_them(store):
    messages = [
        message(f"{n:02}", "x" * 1000, enqueued_at=at(seconds=n)) for n in range(12)
    ]
    land(store, *messages[:10])
    assert store.compact(file_bytes=4000) == (1, 3)
    land(store, messages[0], *messages[9:])
    assert store.compact(file_bytes=4000) == (2, 1)
    assert collect_sorted_values(store.messages(), "message_id") == [
        row["message_id"] for row in messages
    ]
    assert (len(store.messages().inputFiles()), len(store.superseded())) == (3, 3)


def test_bodies_are_shuffled_only_once(store, capsys):
    land(
        store,
        *(
            message(f"{n:03}", "x" * 1000, enqueued_at=at(seconds=n))
            for n in [*range(100), 7]
        ),
    )
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", explain_and_write):
        assert store.compact(file_bytes=25_000) == (1, 5)
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum("content#" in columns for columns in shuffle_inputs) == 1


def test_file_boundaries_match_cumulative_row_size(store):
    body_sizes = [Random(n).choice([0, 10, 200, 900]) for n in range(1500)]
    messages = [
        message(f"{n:04}", "x" * size, enqueued_at=at(seconds=n // 400))
        for n, size in enumerate(body_sizes)
    ]
    land(store, *messages[::-1], *messages[::7], *[messages[700]] * 40)
    land(
        store,
        messages[3] | {"enqueued_at": at(days=1)},
        messages[1400] | {"enqueued_at": at(days=1)},
    )
    store.compact(file_bytes=60_000)
    remove_superseded(store)
    expected = defaultdict(list)
    offset = 0
    row_overhead_bytes = len("0000queue://orderstext") + 2 * 8
    for row, size in zip(messages, body_sizes, strict=True):
        expected[offset // 60_000].append(row["message_id"])
        offset += size + row_overhead_bytes
    actual = [
        pq.ParquetFile(path).read()["message_id"].to_pylist()
        for path in list_data_files(store)
    ]
    assert actual == list(expected.values())


def test_interrupted_compaction_loses_no_data_and_completes_on_retry(store):
    for number in range(2):
        land(
            store,
            *(message(f"{name}{number}", queue=f"queue://{name}") for name in "abc"),
        )
    expected_rows = collect_rows(store.messages())
    original_publish = CompactingTable._publish
    with patch.object(
        CompactingTable, "_publish", lambda *args: crash(original_publish(*args))
    ), pytest.raises(SimulatedCrash):
        store.compact()
    assert (collect_rows(store.messages()), len(store.messages().inputFiles())) == (
        expected_rows,
        5,
    )
    assert store.compact() == (4, 2)
    assert collect_rows(store.messages()) == expected_rows


def test_compaction_preserves_concurrent_writes(store):
    land(store, message("1"))
    original_publish = CompactingTable._publish
    with patch.object(
        CompactingTable,
        "_publish",
        lambda *args: land(store, message("2")) or original_publish(*args),
    ):
        store.compact()
    remove_superseded(store)
    assert collect_sorted_values(store.messages(), "message_id") == ["1", "2"]


def test_superseded_paths_exclude_directories_receivers_may_write_to(store, tmp_path):
    providers = {
        "fake": FakeBroker(
            tmp_path / "broker", [[message("1")], [message("1"), message("2")]]
        )
    }
    ingest(store, ORDERS_OPTIONS | {"connection": "fake"}, providers, receivers=2)
    assert store.compact() == (2, 1)
    assert [Path(path).is_file() for path in store.superseded()] == [True, True]
    assert collect_sorted_values(store.messages(), "message_id") == ["1", "2"]


def test_send_skips_completed_batch_and_resumes_incomplete_batch_after_compaction(
    spark, store
):
    store.send(make_bodies_df(spark, "a", "a"), topic("t"), "writer.1", 0)
    with patch.object(BatchMarkers, "complete", crash), pytest.raises(SimulatedCrash):
        store.send(make_bodies_df(spark, "b"), topic("t"), "writer.1", 1)
    assert store.compact().files_written == 1
    remove_superseded(store)
    assert not store.send(make_bodies_df(spark, "a", "a"), topic("t"), "writer.1", 0)
    assert store.send(make_bodies_df(spark, "b", "b"), topic("t"), "writer.1", 1)
    store.compact()
    assert (
        collect_sorted_values(store.messages(), "content"),
        len(store.messages().inputFiles()),
    ) == (["a", "a", "b", "b"], 1)


@pytest.mark.parametrize("removed", [False, True])
def test_receiver_resumes_after_compaction_without_loss_or_duplicates(
    store, folder, removed
):
    land(store, message("read"))
    TableReceiver(store, ORDERS_OPTIONS, folder).catch_up()
    land(store, message("unread", enqueued_at=at(days=1)))
    store.compact()
    if removed:
        remove_superseded(store)
    land(store, message("written later"))
    resumed_receiver = TableReceiver(store, ORDERS_OPTIONS, folder).catch_up()
    assert collect_sorted_values(resumed_receiver.delivered.read(), "messageId") == [
        "read",
        "unread",
        "written later",
    ]


def test_read_stream_resumes_from_checkpoint_after_compaction(spark, store, folder):
    for message_id in "12":
        land(store, message(message_id))
        store.compact()
        remove_superseded(store)
        writer = read_stream(store, ORDERS_OPTIONS).writeStream.option(
            "checkpointLocation", f"{folder}/position"
        )
        writer.trigger(availableNow=True).start(
            f"{folder}/out", "parquet"
        ).awaitTermination()
    assert collect_sorted_values(spark.read.parquet(f"{folder}/out"), "messageId") == [
        "1",
        "2",
    ]


def test_replayed_batch_is_not_filtered_by_its_own_compacted_acks(store, folder):
    handled = []
    options = ORDERS_OPTIONS | {"acknowledge": True}

    def handle_batch(batch_df, batch_id):
        handled.append((batch_id, collect_sorted_values(batch_df, "messageId")))

    land(store, message("1"))
    with crash_after_each_batch(), pytest.raises(StreamingQueryException):
        Receiver(store, options, handle_batch, folder).catch_up()
    store.compact()
    Receiver(store, options, handle_batch, folder).catch_up()
    Receiver(store, options, handle_batch).catch_up()
    assert handled == [(0, ["1"]), (0, ["1"]), (1, []), (0, [])]


def test_compacted_ledger_excludes_later_and_incomplete_batches(spark, folder):
    ledger = Ledger(
        spark, folder, "message_id string, correlation_id string", "enqueued_at"
    )
    batches = [
        frame(spark, [message(f"{n}{day}", enqueued_at=at(days=day)) for day in (0, 1)])
        for n in range(4)
    ]
    for batch_id, batch_df in enumerate(batches[:3]):
        ledger.record(batch_df, batch_id, TimeCoverage(batch_df) if batch_id else None)
    with patch.object(HadoopFileSystem, "mark", crash), pytest.raises(SimulatedCrash):
        ledger.record(batches[3], 3)
    assert (ledger.compact(), ledger.compact()) == ((6, 2), (0, 0))
    remove_superseded(ledger)
    ledger.record(batches[2], 2, TimeCoverage(batches[2]))
    ledger.record(batches[3], 3)
    first_day_coverage = TimeCoverage(frame(spark, [message("new")]))
    assert collect_sorted_values(
        ledger.before(9, first_day_coverage), "message_id"
    ) == ["00", "10", "20", "30"]
    assert ledger.compact() == (4, 2)
    assert collect_rows(ledger.before(2, first_day_coverage)) == {
        ("00", None, at()): 1,
        ("10", None, at()): 1,
    }
    assert len(ledger.before(9, first_day_coverage).inputFiles()) == 1


def test_live_receiver_deduplicates_redelivered_messages_after_compaction(
    spark, tmp_path, folder
):
    for message_ids in ("1", "12"):
        providers = {
            "fake": FakeBroker(
                tmp_path / message_ids, [list(map(message, message_ids))]
            )
        }
        receiver = LiveTableReceiver(
            spark, ORDERS_OPTIONS | {"connection": "fake"}, providers, folder, 1
        )
        receiver.run(until_idle=True)
        assert receiver.compact() == (len(message_ids), 1)
        remove_superseded(receiver)
    assert collect_sorted_values(receiver.delivered.read(), "messageId") == ["1", "2"]
