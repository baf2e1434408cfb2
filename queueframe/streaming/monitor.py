"""Monitor a queue or topic by logging each micro-batch and recording its metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.messages import content_bytes
from queueframe.options import Options
from queueframe.storage.store import MessageStore
from queueframe.streaming.preview import log_batch
from queueframe.streaming.receiver import Receiver

_AUDIT_SCHEMA = "batch_id bigint, messages bigint, null_contents bigint, content_bytes bigint, audited_at timestamp"


class BatchMonitor(Receiver):
    """Logs each micro-batch and maintains the `audit` table, with one row per batch across restarts."""

    def __init__(
        self, store: MessageStore, options: Options, folder: str | None = None
    ) -> None:
        super().__init__(store, options, self._watch, folder)
        self.audit = self._append_table("audit", _AUDIT_SCHEMA)

    def totals(self, after_batch: int = -1) -> DataFrame:
        """Return one row of audit totals for batch IDs greater than `after_batch` (all batches by default)."""
        aggregations = (
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("messages", "null_contents", "content_bytes")
        )
        return (
            self.audit.read().filter(F.col("batch_id") > after_batch).agg(*aggregations)
        )

    def last_batch_id(self) -> int:
        """Return the latest batch ID in the audit table, or -1 if it is empty."""
        return max(map(int, self.audit.parts()), default=-1)

    def _watch(self, envelopes: DataFrame, batch_id: int) -> None:
        log_batch(envelopes, batch_id)
        metrics = envelopes.select("content", content_bytes()).selectExpr(
            f"{batch_id}L AS batch_id",
            "count(*) AS messages",
            "count_if(content IS NULL) AS null_contents",
            "coalesce(sum(content_bytes), 0) AS content_bytes",
            "current_timestamp() AS audited_at",
        )
        self.audit.append(metrics, batch_id)
