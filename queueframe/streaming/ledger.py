"""Cross-batch state for a streaming job, persisted in a table instead of the state store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queueframe.functions.times import utc_day
from queueframe.plans.extent import TimeCoverage
from queueframe.storage.compaction import (
    TARGET_FILE_BYTES,
    CompactingTable,
    CompactionResult,
    is_merged,
)
from queueframe.storage.workspace import empty_frame


class Ledger:
    """Stores rows from previous micro-batches, partitioned by the day of their time column.

    A lookup lists only the day partitions that a batch covers. Batch directory names include their time bounds,
    so non-overlapping directories are pruned, and Parquet statistics skip further data. Lookup cost scales with
    the batch rather than the age of the stream, and late rows are never dropped.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time_column: str
    ) -> None:
        # A row's batch ID is encoded in its part name, and stored in `recorded_by` after compaction.
        self._time = time_column
        self._stored = f"{schema}, time_us bigint, recorded_by bigint"
        self._table = CompactingTable(spark, path, f"{self._stored}, day date", ["day"])

    def record(
        self, df: DataFrame, batch_id: int, coverage: TimeCoverage | None = None
    ) -> None:
        """Append a batch's distinct rows. Without a `coverage` spanning them, every lookup of their days scans them."""
        time_columns = {
            "time_us": F.unix_micros(self._time),
            "day": utc_day(self._time),
        }
        entries = df.withColumns(time_columns | {"recorded_by": F.expr("bigint(NULL)")})
        self._table.append(
            entries,
            "_".join(map(str, [batch_id, *(coverage and coverage.bounds() or ())])),
        )

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been fully recorded."""
        return bool(self._table.parts(f"{{{batch_id},{batch_id}_*}}"))

    def before(self, batch_id: int, coverage: TimeCoverage) -> DataFrame:
        """Return the rows from previous batches whose timestamps fall within `coverage`.

        A replayed batch does not see the rows written by its own first attempt.
        """

        def should_read_part(part: str) -> bool:
            if is_merged(part):
                return True
            recorded_by, *bounds = map(int, part.split("_"))
            return recorded_by < batch_id and (not bounds or coverage.overlaps(*bounds))

        if batch_id > 0 and (days := coverage.days()):
            df = self._table.read_with_part(
                partitions=days, wanted=should_read_part
            ).filter(coverage.covers("time_us"))
        else:
            df = empty_frame(self._table.spark, self._table.schema)
        history = df.filter(f"recorded_by IS NULL OR recorded_by < {batch_id}").drop(
            "recorded_by"
        )
        return history.withColumn(self._time, F.timestamp_micros("time_us")).drop(
            "time_us", "day", "part"
        )

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
        """Compact each day partition, sorted by time. Partially recorded batches are skipped."""
        committed = set(self._table.parts())
        columns = StructType.fromDDL(self._stored).fieldNames()
        return self._table.compact(
            columns,
            "time_us",
            file_bytes,
            committed.__contains__,
            {"recorded_by": _row_batch_id()},
        )

    def superseded(self) -> list[str]:
        """Return the paths replaced by `compact`, which new lookups no longer read."""
        return self._table.superseded()


def _row_batch_id() -> Column:
    return F.expr(
        "coalesce(recorded_by, try_cast(substring_index(part, '_', 1) AS bigint))"
    )
