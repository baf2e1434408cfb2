"""Parse account change events and build an SCD Type 2 history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import queue
from queueframe.messages import deduplicate_messages
from queueframe.payloads.checked import IS_INVALID, IS_VALID, with_validated_fields
from queueframe.plans.extremes import greatest_per_key
from queueframe.plans.running import RunningAggregate, with_running_aggregates
from queueframe.sources.tables import read_table, table_path
from queueframe.storage.append_table import AppendTable
from queueframe.storage.quarantine import QUARANTINE_COLUMNS, Quarantine
from queueframe.storage.workspace import cached, materialize, resolve_result_folder

ACCOUNT_CHANGES = queue("accounts.changes")
CHANGE_FIELDS = (
    "op string, account_id bigint, version bigint, account_name string, tier string"
)
CHANGE_COLUMNS = (
    "account_id",
    "version",
    "enqueued_at",
    "message_id",
    "op",
    "account_name",
    "tier",
)

_HISTORY_SCHEMA = "account_id bigint, from_version bigint, to_version bigint, account_name string, tier string"


def parse_changes(messages: DataFrame) -> DataFrame:
    """Parse `CHANGE_FIELDS` from each message, setting a rejection `reason` unless it is a valid upsert or delete."""
    is_complete = (
        "op IN ('upsert', 'delete') AND account_id IS NOT NULL AND version IS NOT NULL"
    )
    return with_validated_fields(
        messages.select(*QUARANTINE_COLUMNS), CHANGE_FIELDS, is_complete
    )


def build_version_history(changes: DataFrame) -> DataFrame:
    """Return one row per upsert, valid from its version until the account's next version.

    Changes are deduplicated by account and version, keeping the latest message.
    """
    versions = greatest_per_key(
        changes.select(*CHANGE_COLUMNS),
        ["account_id", "version"],
        ["enqueued_at", "message_id"],
    )
    next_version = RunningAggregate("min", "version", [F.desc("version")])
    version_ranges = with_running_aggregates(
        materialize(versions.drop("enqueued_at", "message_id")),
        ["account_id"],
        to_version=next_version,
    )
    return version_ranges.filter("op = 'upsert'").selectExpr(
        "account_id", "version AS from_version", "to_version", "account_name", "tier"
    )


def account_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return the account history table, quarantining invalid changes."""
    output_dir = resolve_result_folder(
        spark, work_dir, "account-history", [table_path(data_dir, "messages")]
    )
    history_table = AppendTable(spark, f"{output_dir}/history", _HISTORY_SCHEMA)
    with cached(
        parse_changes(
            read_table(spark, data_dir, "messages").filter(ACCOUNT_CHANGES.matches())
        )
    ) as parsed:
        Quarantine(spark, f"{output_dir}/quarantine").add(
            deduplicate_messages(parsed.filter(IS_INVALID)), F.col("reason"), "all"
        )
        history_table.append(build_version_history(parsed.filter(IS_VALID)), "all")
    return history_table.read()
