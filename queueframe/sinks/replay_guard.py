"""Apply the replay detection of `MessageStore.send` to an entire log of sink calls at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import Destination, topic
from queueframe.messages import properties
from queueframe.plans.copies import repeat_rows
from queueframe.plans.running import RunningAggregate, with_running_aggregates
from queueframe.sources.tables import read_table
from queueframe.storage.append_table import AppendTable
from queueframe.storage.store import MessageStore
from queueframe.storage.workspace import materialize, new_scratch_path

_MESSAGE_KEY_COLUMNS = ["writer_id", "batch_id", "content"]


class ReplayGuard:
    """Writes the output of multiple streaming writers, dropping replays but preserving genuine duplicates.

    A row is accepted if its batch id exceeds every id its writer completed in an earlier call.
    A batch may be attempted several times before it completes. In that case, the number of copies
    written for each message body is its maximum count in any single attempt.
    """

    def __init__(
        self, store: MessageStore, destination: Destination, folder: str
    ) -> None:
        self.store = store
        self.destination = destination
        self._positions = AppendTable(
            store.spark, f"{folder}/positions", "writer_id string, last_batch_id bigint"
        )

    def write(self, sink_rows: DataFrame) -> None:
        """Write the log's messages that are missing from the destination. It may extend or repeat an earlier log."""
        max_completed_id = F.expr("max(IF(completed, batch_id, NULL)) AS completed_id")
        calls = materialize(
            sink_rows.groupBy("writer_id", "call_no").agg(max_completed_id)
        )
        high_water_marks = (
            with_running_aggregates(
                calls,
                ["writer_id"],
                earlier_id=RunningAggregate("max", "completed_id", ["call_no"]),
            )
            .join(self.positions(), "writer_id", "left")
            .selectExpr(
                "writer_id", "call_no", "greatest(earlier_id, last_batch_id, -1) AS bar"
            )
        )
        counts_per_call = (
            sink_rows.groupBy(*_MESSAGE_KEY_COLUMNS, "call_no")
            .count()
            .join(high_water_marks, ["writer_id", "call_no"])
        )
        expected_counts = (
            counts_per_call.filter("batch_id > bar")
            .groupBy(_MESSAGE_KEY_COLUMNS)
            .agg(F.max("count").alias("wanted"))
        )
        missing_counts = expected_counts.join(
            self.written(), _MESSAGE_KEY_COLUMNS, "left"
        ).selectExpr(*_MESSAGE_KEY_COLUMNS, "wanted - coalesce(copies, 0) AS copies")
        outgoing = repeat_rows(missing_counts).select(
            "content", properties(writer_id="writer_id", batch_id="batch_id")
        )
        self.store.send(outgoing, self.destination)
        self._positions.append(
            calls.groupBy("writer_id").agg(
                F.expr("greatest(max(completed_id), -1) AS last_batch_id")
            )
        )

    def positions(self) -> DataFrame:
        """Return each writer's last completed batch id, or -1 if it has none."""
        return (
            self._positions.read()
            .groupBy("writer_id")
            .agg(F.max("last_batch_id").alias("last_batch_id"))
        )

    def written(self) -> DataFrame:
        """Count the destination's messages by writer, batch and body."""
        messages = self.store.messages(self.destination).selectExpr(
            "properties.writer_id AS writer_id",
            "CAST(properties.batch_id AS bigint) AS batch_id",
            "content",
        )
        return messages.groupBy(_MESSAGE_KEY_COLUMNS).agg(F.count("*").alias("copies"))


def sink_replay_guard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the `sink_rows` log to the `guarded` topic and return the resulting message counts."""
    folder = work_dir or new_scratch_path(spark, "replay-guard")
    guard = ReplayGuard(
        MessageStore(spark, f"{folder}/store"), topic("guarded"), folder
    )
    guard.write(read_table(spark, data_dir, "sink_rows"))
    return guard.written()
