"""Streaming job that archives all messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.destinations import folder_name_column
from queueframe.functions.times import utc_day
from queueframe.messages import MESSAGE_SCHEMA, content_bytes
from queueframe.storage.workspace import get_or_set_conf
from queueframe.streaming.job import MessageJob


class Archiver(MessageJob):
    """Writes deduplicated messages to the `archive` table, partitioned by destination and arrival date."""

    def __init__(self, messages: DataFrame, folder: str | None = None) -> None:
        super().__init__(messages, folder)
        self.archive = self._append_table(
            "archive",
            f"{MESSAGE_SCHEMA}, destination string, day date",
            ["destination", "day"],
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        archive_df = batch.withColumns(
            {"destination": folder_name_column(), "day": utc_day("enqueued_at")}
        )
        # Even a small batch writes many partitions, so use all cores. This affects only the stream's own session.
        get_or_set_conf(
            batch.sparkSession,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            "1k",
        )
        self.archive.append(archive_df, batch_id)

    def contents(self) -> DataFrame:
        """Return the archived message count, content size and arrival time range per destination and day."""
        return (
            self.archive.read()
            .groupBy("queue", "day")
            .agg(
                F.expr("count(*) AS messages"),
                F.sum(content_bytes()).alias("content_bytes"),
                F.expr("min(enqueued_at) AS first_at"),
                F.expr("max(enqueued_at) AS last_at"),
            )
        )
