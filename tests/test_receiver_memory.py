"""Tests that a receiver buffers one bounded chunk regardless of message count or size. All messages are synthetic."""

from __future__ import annotations

import tracemalloc
from itertools import islice
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from queueframe.broker.client import Backoff, Broker, Connection
from queueframe.broker.ingest import BacklogLimit, IngestLimits, Receivers
from queueframe.destinations import folder_name
from queueframe.options import SourceOptions
from tests.support import message, collect_sorted_values

MIB = 1 << 20


class MemoryTrackingClient:
    """Fake client that delivers each message once and records its calls and the peak memory sampled on receive."""

    def __init__(self, messages, fails_at=None):
        self.timeouts = []
        self.acknowledged = []
        self.most_held = 0
        self._messages = iter(messages)
        self._fails_at = fails_at
        self._given = 0
        self._arrow_before = pa.total_allocated_bytes()

    def receive(self, source, limit, timeout_ms):
        self.timeouts.append(timeout_ms)
        if len(self.timeouts) == self._fails_at:
            raise ConnectionError("the broker is down")
        batch = list(islice(self._messages, limit))
        self._given += len(batch)
        allocated_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - self._arrow_before
        )
        self.most_held = max(self.most_held, allocated_bytes)
        return batch

    def acknowledge(self):
        self.acknowledged.append(self._given)

    def close(self):
        pass


def generate_messages(count, body_bytes=10):
    return (message(f"{n:06}", str(n).ljust(body_bytes)) for n in range(count))


def receive(store, client, options=None, backlog=None):
    """Run a single receiver in-process so its memory usage can be traced."""
    source_options = SourceOptions.for_broker(
        {"queue": ">", "receiver.timeout": 60_000} | (options or {})
    )
    limits = IngestLimits(backoff=Backoff(first_seconds=0.01))
    receivers = Receivers(
        store,
        source_options,
        Broker(lambda _: client, Connection()),
        1,
        limits,
        backlog,
    )
    # Warm up Arrow before tracing: it lazily imports modules on its first conversion.
    pa.array([0])
    tracemalloc.start()
    try:
        return receivers._receive(0, None)
    finally:
        tracemalloc.stop()


def assert_stored_once(store, count):
    assert collect_sorted_values(store.messages(), "message_id") == [
        f"{n:06}" for n in range(count)
    ]


@pytest.mark.parametrize(
    ("count", "body_bytes", "most_mib"), [(60_000, 10, 10), (1000, 100_000, 24)]
)
def test_snapshot_read_uses_bounded_memory(store, count, body_bytes, most_mib):
    client = MemoryTrackingClient(generate_messages(count, body_bytes))
    assert receive(store, client, {"acknowledge": False}) == count
    assert client.most_held < most_mib * MIB
    assert client.acknowledged == []
    assert_stored_once(store, count)


@pytest.mark.parametrize(
    ("count", "body_bytes", "most_mib"), [(30_000, 10, 6), (1000, 100_000, 24)]
)
def test_memory_stays_bounded_with_large_backlog_limit(
    store, count, body_bytes, most_mib
):
    client = MemoryTrackingClient(generate_messages(count, body_bytes))
    assert (
        receive(store, client, backlog=BacklogLimit(10**12, [store.message_folder]))
        == count
    )
    assert client.most_held < most_mib * MIB
    assert client.acknowledged[-1] == count
    assert_stored_once(store, count)


def test_writes_one_file_per_destination_per_chunk_in_bounded_memory(store):
    count = 60_000
    destinations = [f"queue://q{n}" for n in range(30)]
    client = MemoryTrackingClient(
        message(f"{n:06}", queue=destinations[n % len(destinations)])
        for n in range(count)
    )
    assert receive(store, client) == count
    assert client.most_held < 10 * MIB
    assert client.acknowledged == [50_000, count]
    for index, destination in enumerate(destinations):
        files = Path(
            store.root, "messages", f"destination={folder_name(destination)}"
        ).rglob("*.parquet")
        first_chunk_ids, second_chunk_ids = sorted(
            pq.ParquetFile(path).read()["message_id"].to_pylist() for path in files
        )
        assert first_chunk_ids + second_chunk_ids == [
            f"{n:06}" for n in range(index, count, len(destinations))
        ]


@pytest.mark.parametrize("backlog_bytes", [None, 10**12])
def test_memory_stays_bounded_when_message_size_increases(store, backlog_bytes):
    small_count, count = 2100, 3300
    client = MemoryTrackingClient(
        message(f"{n:06}", str(n).ljust(10 if n < small_count else 100_000))
        for n in range(count)
    )
    assert (
        receive(
            store,
            client,
            backlog=backlog_bytes
            and BacklogLimit(backlog_bytes, [store.message_folder]),
        )
        == count
    )
    assert client.most_held < 32 * MIB
    assert client.acknowledged[-1] == count
    assert_stored_once(store, count)


def test_releases_written_chunk_before_blocking_on_broker(store):
    client = MemoryTrackingClient(generate_messages(1000, body_bytes=10_000))
    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []
    client.acknowledge = lambda: memory_samples.append(
        pa.total_allocated_bytes() - baseline_bytes
    )
    assert receive(store, client) == 1000
    assert max(memory_samples) < MIB
    assert_stored_once(store, 1000)


def test_receive_timeout_mid_chunk_ends_read(store):
    client = MemoryTrackingClient(generate_messages(16))
    assert receive(store, client) == 16
    assert (client.timeouts, client.acknowledged) == ([60_000, 60_000], [16])


def test_flushes_buffered_messages_before_blocking_indefinitely(store):
    client = MemoryTrackingClient(generate_messages(16))
    assert receive(store, client, {"receiver.timeout": 0}) == 16
    assert (client.timeouts, client.acknowledged) == ([0, 1000, 0], [16])


def test_outage_mid_chunk_loses_no_messages_without_redelivery(store):
    assert (
        receive(store, MemoryTrackingClient(generate_messages(100), fails_at=2)) == 100
    )
    assert_stored_once(store, 100)


def test_outage_between_single_message_reads_loses_no_messages(store):
    assert (
        receive(
            store,
            MemoryTrackingClient(generate_messages(100), fails_at=20),
            backlog=BacklogLimit(10**6, [store.message_folder]),
        )
        == 100
    )
    assert_stored_once(store, 100)


@pytest.mark.parametrize("limits", [{"chunk_messages": 0}, {"chunk_bytes": 0}])
def test_rejects_zero_chunk_size(store, limits):
    with pytest.raises(ValueError, match="room"):
        Receivers(
            store,
            SourceOptions.for_broker({"queue": "q"}),
            None,
            1,
            IngestLimits(**limits),
        )
