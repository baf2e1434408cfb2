"""Tests that sender memory usage stays bounded regardless of part file size."""

from __future__ import annotations

from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from queueframe.broker.batches import _send_part_file
from queueframe.broker.client import Broker, Connection


def test_send_part_file_does_not_load_entire_row_group(tmp_path):
    # Use random message bodies so the data does not compress.
    bodies = [Random(n).randbytes(500).hex() for n in range(40_000)]
    sent_bodies = []
    allocated_bytes = []
    pq.write_table(pa.table({"content": bodies}), tmp_path / "part.parquet")
    baseline_bytes = pa.total_allocated_bytes()

    def send(_destination, body):
        sent_bodies.append(body)
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)

    broker = Broker(
        lambda _: SimpleNamespace(send=send, close=lambda: None), Connection()
    )
    assert _send_part_file(
        broker, "topic://t", f"file:{tmp_path}", 0, "part.parquet"
    ) == len(bodies)
    assert sent_bodies == bodies
    assert max(allocated_bytes) < 15_000_000
