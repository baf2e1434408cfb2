"""Delivery state tracking for queue messages, based on message, acknowledgement and rollback streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.destinations import ALL_QUEUES
from queueframe.plans.extent import TimeCoverage
from queueframe.storage.workspace import cached, run_in_parallel
from queueframe.streaming.job import StreamJob

_DELIVERY_STATE_SCHEMA = (
    "message_id string, queue string, acked_at timestamp, failures bigint"
)
_STATE_SQL = "CASE WHEN acked_at IS NOT NULL THEN 'acknowledged' WHEN failures > 0 THEN 'rolled_back' ELSE 'waiting' END"


class DeliveryStateTracker(StreamJob):
    """Merges three streams, whose events may arrive out of order, into one table keyed by message ID.

    No stream-stream join is needed. Each event is a partial update: a queue, an acknowledgement time or one failure.
    Updates can be merged in any order, so an early acknowledgement stays in the table until its message arrives,
    and a batch does not need to read the history. Only rollbacks are counted, so only they are deduplicated
    against a ledger, which is looked up by `rolled_back_at`.
    """

    def __init__(
        self,
        messages: DataFrame,
        acks: DataFrame,
        rollbacks: DataFrame,
        folder: str | None = None,
    ) -> None:
        row_json = F.to_json(
            F.struct(
                "message_id", "client_id", F.unix_micros("rolled_back_at"), "error_text"
            )
        )
        failures = rollbacks.select(
            "message_id",
            "rolled_back_at",
            F.unhex(F.sha2(row_json, 256)).alias("digest"),
        )
        events = (
            messages.filter(ALL_QUEUES.matches())
            .select("message_id", "queue")
            .unionByName(
                acks.select("message_id", "acked_at"), allowMissingColumns=True
            )
            .unionByName(failures, allowMissingColumns=True)
        )
        super().__init__(events, folder)
        self._facts = self._merge_table(
            "states", _DELIVERY_STATE_SCHEMA, _merge_delivery_states
        )
        self._rollbacks = self._ledger("rollbacks", "digest binary", "rolled_back_at")

    def states(self) -> DataFrame:
        """Return each queue message's `state`, earliest acknowledgement time and number of `failures`."""
        arrived = self._facts.read().filter("queue IS NOT NULL")
        return arrived.selectExpr(
            "message_id", "queue", f"{_STATE_SQL} AS state", "acked_at", "failures"
        )

    def unmatched(self) -> DataFrame:
        """Return IDs that were acknowledged or rolled back but have no matching queue message yet."""
        return self._facts.read().filter("queue IS NULL").drop("queue")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        failures = batch.filter("digest IS NOT NULL")
        coverage = TimeCoverage(failures, "rolled_back_at")
        seen_failures = self._rollbacks.before(batch_id, coverage)
        with cached(
            failures.dropDuplicates(["digest"]).join(
                seen_failures, "digest", "left_anti"
            )
        ) as new_failures:
            df = batch.filter("digest IS NULL").unionByName(new_failures)
            run_in_parallel(
                self.spark,
                lambda: self._facts.merge(
                    df.withColumn("failures", F.expr("bigint(digest IS NOT NULL)")),
                    batch_id,
                ),
                lambda: self._rollbacks.record(new_failures, batch_id, coverage),
            )


def _merge_delivery_states(rows: DataFrame) -> DataFrame:
    return rows.groupBy("message_id").agg(
        F.max("queue").alias("queue"),
        F.min("acked_at").alias("acked_at"),
        F.sum("failures").alias("failures"),
    )
