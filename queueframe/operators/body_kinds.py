"""Body kind validation. Readers return only text bodies; other kinds fail the read or are optionally split off."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from queueframe.messages import (
    IS_NOT_TEXT,
    IS_TEXT,
    MESSAGE_SCHEMA,
    deduplicate_messages,
)
from queueframe.sources.tables import read_table, table_path
from queueframe.storage.append_table import AppendTable
from queueframe.storage.quarantine import NOT_TEXT, Quarantine
from queueframe.storage.workspace import run_in_parallel, resolve_result_folder


class BodyKindSplit(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def require_text(messages: DataFrame) -> DataFrame:
    """Return the same rows with a lazy assertion that fails any action, including a count, on a non-text body."""
    error_expr = (
        "format_string('Message %s has a %s body, not text', message_id, body_kind)"
    )
    # Wrapping the check in a generator stops the optimizer from pruning it or pushing it below an upstream join.
    return messages.selectExpr(
        "*", f"explode(array(assert_true({IS_TEXT}, {error_expr}))) AS _checked"
    ).drop("_checked")


def split_by_body_kind(messages: DataFrame) -> BodyKindSplit:
    """Split messages into deduplicated text (accepted) and non-text (rejected) DataFrames."""
    return BodyKindSplit(
        *(
            deduplicate_messages(messages.filter(predicate))
            for predicate in (IS_TEXT, IS_NOT_TEXT)
        )
    )


def body_kind_split(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write text messages to a table, quarantine the rest, and return whether each message was accepted."""
    folder = resolve_result_folder(
        spark, work_dir, "body-kinds", [table_path(data_dir, "messages")]
    )
    accepted_table = AppendTable(spark, f"{folder}/accepted", MESSAGE_SCHEMA)
    quarantine = Quarantine(spark, f"{folder}/quarantine")
    split = split_by_body_kind(read_table(spark, data_dir, "messages"))
    run_in_parallel(
        spark,
        lambda: accepted_table.append(split.accepted, "all"),
        lambda: quarantine.add(split.rejected, NOT_TEXT, "all"),
    )
    columns = ("message_id", "queue", "body_kind")
    accepted_messages = accepted_table.read().selectExpr(*columns, "true AS accepted")
    return accepted_messages.union(
        quarantine.read().selectExpr(*columns, "false AS accepted")
    )
