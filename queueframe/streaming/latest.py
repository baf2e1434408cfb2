"""Streaming jobs that maintain the latest message per key.

Duplicates do not change which message is the latest, so these jobs need no deduplication ledger.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import ALL_TOPICS
from queueframe.messages import IS_CORRELATED, IS_TEXT, event_time, deduplicate_messages
from queueframe.payloads.accounts import ACCOUNT_CHANGES, CHANGE_COLUMNS, parse_changes
from queueframe.payloads.checked import IS_INVALID, IS_VALID
from queueframe.plans.extremes import greatest_per_key
from queueframe.sources.tables import read_table, stream_table
from queueframe.storage.workspace import cached, run_in_parallel
from queueframe.streaming.job import StreamJob

_VALUE_SCHEMA = "queue string, correlation_id string, message_id string, content string, value_at timestamp"
_ACCOUNT_SCHEMA = (
    "account_id bigint, version bigint, from_snapshot boolean, enqueued_at timestamp, message_id string, "
    "op string, account_name string, tier string"
)
_BEFORE_FIRST_BATCH = -1


class LastValueCache(StreamJob):
    """Keeps the most recently sent text message per topic and correlation ID in `values` to bootstrap subscribers."""

    def __init__(self, messages: DataFrame, folder: str | None = None) -> None:
        keyed = messages.filter(ALL_TOPICS.matches()).filter(
            f"{IS_TEXT} AND {IS_CORRELATED}"
        )
        super().__init__(
            keyed.select(
                "queue",
                "correlation_id",
                "message_id",
                "content",
                event_time().alias("value_at"),
            ),
            folder,
        )
        get_latest = partial(
            greatest_per_key,
            keys=["queue", "correlation_id"],
            order=["value_at", "message_id"],
        )
        self.values = self._merge_table("values", _VALUE_SCHEMA, get_latest)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.values.merge(batch, batch_id)


class AccountMerger(StreamJob):
    """Applies CDC messages to an account snapshot, keeping the highest version of each account.

    Ties are resolved in favour of the snapshot, then the later message. Deletes are retained as
    tombstones, so a late-arriving older upsert cannot recreate the account.
    """

    def __init__(
        self, changes: DataFrame, snapshot: DataFrame, folder: str | None = None
    ) -> None:
        super().__init__(parse_changes(changes), folder)
        get_latest = partial(
            greatest_per_key,
            keys=["account_id"],
            order=["version", "from_snapshot", "enqueued_at", "message_id"],
        )
        self._accounts = self._merge_table("accounts", _ACCOUNT_SCHEMA, get_latest)
        null_metadata = (
            "CAST(NULL AS timestamp) AS enqueued_at",
            "CAST(NULL AS string) AS message_id",
        )
        initial_state = snapshot.selectExpr(
            "account_id",
            "version",
            "true AS from_snapshot",
            *null_metadata,
            "'upsert' AS op",
            "account_name",
            "tier",
        )
        self._accounts.merge(initial_state, _BEFORE_FIRST_BATCH)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as parsed:
            changes = parsed.filter(IS_VALID).selectExpr(
                *CHANGE_COLUMNS, "false AS from_snapshot"
            )
            run_in_parallel(
                self.spark,
                lambda: self._accounts.merge(changes, batch_id),
                lambda: self.quarantine.add_new(
                    deduplicate_messages(parsed.filter(IS_INVALID)),
                    F.col("reason"),
                    batch_id,
                ),
            )

    def accounts(self) -> DataFrame:
        """Return the current state of each account, excluding deleted accounts."""
        return (
            self._accounts.read()
            .filter("op = 'upsert'")
            .select("account_id", "account_name", "tier", "version")
        )


def topic_last_value(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest value for each topic and correlation ID."""
    return (
        LastValueCache(stream_table(spark, data_dir, "messages"), work_dir)
        .catch_up()
        .values.read()
    )


def account_changes_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the `accounts` table with the changes from the `accounts.changes` queue applied."""
    changes = stream_table(spark, data_dir, "messages").filter(
        ACCOUNT_CHANGES.matches()
    )
    return (
        AccountMerger(changes, read_table(spark, data_dir, "accounts"), work_dir)
        .catch_up()
        .accounts()
    )
