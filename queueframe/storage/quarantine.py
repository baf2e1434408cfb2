"""Quarantine for messages that a job could not process, stored with their raw body and the failure reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.storage.append_table import AppendTable

NOT_TEXT = "not_text"
MALFORMED = "malformed"
BEYOND_LIMITS = "beyond_limits"
INCOMPLETE = "incomplete"

QUARANTINE_COLUMNS = ("message_id", "queue", "body_kind", "content", "enqueued_at")
_SCHEMA = "message_id string, queue string, body_kind string, content string, enqueued_at timestamp, reason string"


class Quarantine:
    """A table of quarantined messages. Quarantining a message does not acknowledge it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = AppendTable(spark, path, _SCHEMA)

    def add(
        self, messages: DataFrame, reason: str | Column, part: str | int | None = None
    ) -> None:
        """Quarantine messages. A named part is written at most once; empty input, the usual case, writes no part."""
        self._table.append_if_any(messages.withColumn("reason", F.lit(reason)), part)

    def add_new(
        self, messages: DataFrame, reason: str | Column, part: str | int | None = None
    ) -> None:
        """Like `add`, but skip messages that are already quarantined, for jobs that may reprocess them."""
        self.add(
            messages.join(self.read().select("message_id"), "message_id", "left_anti"),
            reason,
            part,
        )

    def read(self) -> DataFrame:
        return self._table.read()
