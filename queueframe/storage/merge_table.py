"""A keyed Parquet table maintained by streaming upserts."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from queueframe.storage.append_table import AppendTable


class _BatchRange(NamedTuple):
    """The inclusive range of micro-batches stored in one part."""

    first: int
    last: int

    @property
    def part(self) -> str:
        return f"{self.first}_{self.last}"


class MergeTable:
    """Supports upserts without rewriting the whole table for every micro-batch.

    `combine` must reduce rows to one per key, preserve the schema, and be associative and
    commutative, like sums, min/max and interval unions. Each batch is merged with the newest parts,
    one by one, while they span no more batches than the merge so far. After n batches, both the
    rewrites per row and the parts a reader opens are therefore bounded by log2(n) + 1.
    Each merge is published by a single rename, so it is atomic for readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._table = AppendTable(spark, path, schema)
        self._combine = combine

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, unless this batch or a later one has already been merged."""
        live_ranges = self._live()
        if live_ranges and batch_id <= live_ranges[-1].last:
            return
        merged_range = _BatchRange(batch_id, batch_id)
        source_ranges = []
        while (
            live_ranges
            and live_ranges[-1].last - live_ranges[-1].first
            <= merged_range.last - merged_range.first
        ):
            source_ranges.append(live_ranges.pop())
            merged_range = merged_range._replace(first=source_ranges[-1].first)
        if source_ranges:
            stored = self._table.read(
                [batch_range.part for batch_range in source_ranges]
            )
            df = df.select(stored.columns).unionByName(stored)
        self._table.append(self._combine(df), merged_range.part)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        live_ranges = self._live()
        stored = self._table.read([batch_range.part for batch_range in live_ranges])
        return self._combine(stored) if len(live_ranges) > 1 else stored

    def superseded(self) -> list[str]:
        """List folders that new readers no longer use. They can be deleted once in-flight reads finish."""
        live_parts = {batch_range.part for batch_range in self._live()}
        return [
            f"{self._table.path}/part={part}"
            for part in self._table.parts()
            if part not in live_parts
        ]

    def _live(self) -> list[_BatchRange]:
        stored_ranges = [
            _BatchRange(*map(int, part.split("_"))) for part in self._table.parts()
        ]
        live_ranges: list[_BatchRange] = []
        for batch_range in sorted(stored_ranges, key=lambda b: (b.first, -b.last)):
            if not live_ranges or batch_range.first > live_ranges[-1].last:
                live_ranges.append(batch_range)
        return live_ranges
