"""Preview the message bodies that publishing the outbox would send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queueframe.functions.row_text import row_text
from queueframe.sources.tables import read_table

SCALAR_COLUMNS = (
    "outbox_id",
    "account_id",
    "event_type",
    "amount",
    "weight",
    "urgent",
    "due_on",
    "created_at",
    "note",
)
NESTED_COLUMNS = ("outbox_id", "tags", "ship_to", "digest")


def row_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each outbox row's scalar columns as message text."""
    return _render_outbox_rows(read_table(spark, data_dir, "outbox"), SCALAR_COLUMNS)


def row_to_text_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each outbox row's array, struct and binary columns as message text."""
    return _render_outbox_rows(read_table(spark, data_dir, "outbox"), NESTED_COLUMNS)


def _render_outbox_rows(outbox: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return outbox.select("outbox_id", row_text(outbox, *columns).alias("content"))
