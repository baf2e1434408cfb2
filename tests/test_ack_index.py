"""Tests that acknowledgement export indexing scales with new data, regardless of how long a stream runs."""

from __future__ import annotations

import random
import shutil
from collections import Counter
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest

from queueframe import MessageStore, TableReceiver, queue
from queueframe.messages import ACK_SCHEMA, MESSAGE_SCHEMA
from queueframe.plans import narrowing
from queueframe.plans.extent import TimeCoverage
from queueframe.storage.ack_history import AckHistory
from tests.support import make_arrow_table, at, frame, message, collect_sorted_values


class ExportsFixture:
    """Appendable message and ack exports, and a store that reads them. The path deliberately contains a space."""

    def __init__(self, spark, folder: Path) -> None:
        self.folder = folder / "the exports"
        for name in ("messages", "acks"):
            (self.folder / name).mkdir(parents=True)
        self.store = MessageStore(
            spark, *(str(self.folder / name) for name in ("store", "messages", "acks"))
        )

    def add_messages(self, rows) -> None:
        self._add("messages", make_arrow_table(rows, MESSAGE_SCHEMA))

    def add_acks(self, message_ids) -> None:
        self._add(
            "acks",
            make_arrow_table(
                [(message_id, None, at()) for message_id in message_ids], ACK_SCHEMA
            ),
        )

    def _add(self, name, table) -> None:
        pq.write_table(
            table,
            self.folder
            / name
            / f"{len(list((self.folder / name).iterdir())):03}.parquet",
        )


def make_daily_messages(day, count=10):
    return [
        message(f"ID:p:{1000 * (day + 1) + i}", enqueued_at=at(days=day, seconds=i))
        for i in range(count)
    ]


def ids(rows):
    return [row["message_id"] for row in rows]


def lookup_acked_ids(store, rows):
    acks_df = store.acks_of(
        TimeCoverage(frame(store.spark, rows)), queue("orders"), indexed=True
    )
    return set(collect_sorted_values(acks_df, "message_id"))


@pytest.fixture
def rows_read():
    """Count the rows in files scanned during indexing and lookups, by kind of read."""
    row_counts = Counter()
    original_read = AckHistory._read

    def read_and_count(history, schema, paths):
        df = original_read(history, schema, paths)
        kind = (
            "looked up"
            if "arrival_us" in schema
            else "acks" if "acked_at" in schema else schema.split()[0]
        )
        row_counts[kind] += sum(
            pq.read_metadata(unquote(urlsplit(uri).path)).num_rows
            for uri in df.inputFiles()
        )
        return df

    with patch.object(AckHistory, "_read", read_and_count), patch.object(
        narrowing, "BROADCAST_KEYS", 0
    ):
        yield row_counts


def test_export_is_scanned_once_and_each_batch_looks_up_only_its_own_acks(
    spark, tmp_path, folder, rows_read
):
    exports = ExportsFixture(spark, tmp_path)
    options = {"queue": "orders", "maxFilesPerTrigger": 1, "acknowledge": True}
    exports.add_acks(
        message_id
        for day in range(9)
        for message_id in ids(make_daily_messages(day))[1:]
    )
    for run in range(3):
        for day in range(3 * run, 3 * run + 3):
            exports.add_messages(make_daily_messages(day))
        receiver = TableReceiver(exports.store, options, folder).catch_up()
    assert collect_sorted_values(receiver.delivered.read(), "messageId") == [
        ids(make_daily_messages(day))[0] for day in range(9)
    ]
    # The full export is read once; each later run rereads the acks left unmatched by the first run.
    assert +rows_read == {"acks": 81 + 54 + 54, "looked up": 81, "message_id": 90}


def test_growing_export_is_indexed_incrementally(spark, tmp_path, rows_read):
    exports = ExportsFixture(spark, tmp_path)
    for day in range(8):
        exports.add_messages(make_daily_messages(day))
        late_ack_ids = ids(make_daily_messages(day - 1))[5:] if day else []
        exports.add_acks([*ids(make_daily_messages(day))[:5], *late_ack_ids])
        assert lookup_acked_ids(exports.store, make_daily_messages(day)) == set(
            ids(make_daily_messages(day))[:5]
        )
    # Each message file is read once on arrival, and once more for the late acknowledgements.
    assert (rows_read["acks"], rows_read["looked up"], rows_read["message_id"]) == (
        75,
        40,
        80 + 70,
    )


def test_unmatched_acks_are_stored_once(spark, tmp_path):
    exports = ExportsFixture(spark, tmp_path)
    exports.add_acks(
        [
            *(f"unknown {i}" for i in range(50)),
            *(ids(make_daily_messages(day))[0] for day in range(4)),
        ]
    )
    for day in range(4):
        exports.add_messages(make_daily_messages(day))
        assert lookup_acked_ids(exports.store, make_daily_messages(day)) == {
            ids(make_daily_messages(day))[0]
        }
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in exports.folder.rglob("day=unmatched/*.parquet")
        )
        == 53
    )


def test_lookup_finds_all_acks_regardless_of_arrival_order(spark, tmp_path):
    exports = ExportsFixture(spark, tmp_path)
    rng = random.Random(3)
    stored_rows = []
    acked_ids = set()
    message_ids = [f"{rng.getrandbits(rng.choice((8, 64))):x}-{i}" for i in range(43)]
    remaining_rows = [
        message(message_id, enqueued_at=at(days=i % 3))
        for i, message_id in enumerate(message_ids)
    ]
    for step in "amaalcmba":
        if step in "mlb":
            new_rows = remaining_rows[:10]
            remaining_rows = remaining_rows[10:]
            stored_rows += new_rows
            add_messages = (
                exports.add_messages
                if step != "l"
                else lambda rows: exports.store.land(frame(spark, rows))
            )
            add_messages([*new_rows, stored_rows[0]])
        if step in "ab":
            acked_ids.update(new_ack_ids := rng.sample(message_ids, 8))
            exports.add_acks(new_ack_ids)
        if step == "c":
            exports.store.compact()
            for path in exports.store.superseded():
                shutil.rmtree(path)
        assert lookup_acked_ids(exports.store, stored_rows) == acked_ids & set(
            ids(stored_rows)
        )


def test_single_file_export_can_be_overwritten_with_more_rows(spark, tmp_path):
    export_path = tmp_path / "acks.parquet"
    rows = make_daily_messages(0)
    store = MessageStore(spark, str(tmp_path / "store"), ack_history=str(export_path))
    store.land(frame(spark, rows))
    for count in (2, 6):
        pq.write_table(
            make_arrow_table(
                [(message_id, None, at()) for message_id in ids(rows)[:count]],
                ACK_SCHEMA,
            ),
            export_path,
        )
        assert lookup_acked_ids(store, rows) == set(ids(rows)[:count])
