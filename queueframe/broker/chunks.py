"""In-memory buffering of messages that have been received but not yet stored."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc

Messages = Sequence[Mapping[str, Any]]

_REQUIRED_FIELDS = ("message_id", "queue", "body_kind", "enqueued_at")

_INITIAL_BATCH_MESSAGES = 16
# If large messages follow small ones, up to this many are fetched before the batch size can adapt.
_MAX_BATCH_MESSAGES = 128
_TARGET_BATCH_BYTES = 1 << 20


class Chunk:
    """A message buffer that converts each batch to Arrow, since Python objects use several times more memory."""

    def __init__(self, schema: pa.Schema, max_messages: int, max_bytes: int) -> None:
        self._schema = schema
        self._max_messages = max_messages
        self._max_bytes = max_bytes
        self._pieces: list[pa.Table] = []
        self._count = self._bytes = 0
        self._piece_size = _INITIAL_BATCH_MESSAGES

    def __len__(self) -> int:
        return self._count

    def wanted(self) -> int:
        """Return the number of messages to fetch next, or 0 if the chunk is full."""
        return (
            0
            if self._bytes >= self._max_bytes
            else max(min(self._piece_size, self._max_messages - self._count), 0)
        )

    def add(self, messages: Messages) -> None:
        batch = pa.Table.from_pylist(list(messages), self._schema)
        if missing := [name for name in _REQUIRED_FIELDS if batch[name].null_count]:
            raise ValueError(f"The client returned messages without {missing}")
        nbytes = batch.get_total_buffer_size()
        self._pieces.append(batch)
        self._count += len(batch)
        self._bytes += nbytes
        # Message sizes are unknown until fetched, so start with small batches and grow while messages stay small.
        self._piece_size = max(
            min(
                2 * len(batch),
                _MAX_BATCH_MESSAGES,
                _TARGET_BATCH_BYTES * len(batch) // nbytes,
            ),
            1,
        )

    def by_destination(self) -> Iterator[tuple[str, pa.Table]]:
        """Yield `(destination, messages)` pairs, preserving arrival order within each destination."""
        table, offset = pa.concat_tables(self._pieces), 0
        # Sorting copies the table, so skip it when there is only one destination.
        if len(pc.unique(table["queue"])) > 1:
            table = table.sort_by("queue")
        for group in pc.value_counts(table["queue"]).to_pylist():
            yield group["values"], table.slice(offset, group["counts"])
            offset += group["counts"]

    def release(self) -> None:
        """Clear the buffered messages and release unused Arrow pool memory. The message count is preserved."""
        if self._pieces:
            self._pieces.clear()
            pa.default_memory_pool().release_unused()
