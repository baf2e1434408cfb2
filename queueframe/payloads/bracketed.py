"""Parse bracketed row text into columns.

Row text has no quoting, so it can be split unambiguously only if at most one field may contain
commas: the last field in an export, or the first field in a relayed envelope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import queue, topic
from queueframe.functions.row_text import parse_nullable_field
from queueframe.messages import ENVELOPE_COLUMNS, IS_TEXT, deduplicate_messages
from queueframe.sources.tables import read_table
from queueframe.storage.quarantine import MALFORMED, Quarantine
from queueframe.storage.workspace import new_scratch_path

EXPORTS = queue("exports")
INVOICE_RELAY = topic("invoices.relay")

# Export format: [outbox_id,event_type,amount,note].
_EXPORT_FIELDS = {
    "outbox_id": "bigint",
    "event_type": "string",
    "amount": "decimal(12,2)",
    "note": "string",
}
_EXPORT_PATTERN = r"(?s)\A\[[0-9]{1,18},[^,]*,(null|-?[0-9]{1,10}\.[0-9]{2}),.*\]\z"
_HEADERS = ENVELOPE_COLUMNS[1:]
_RELAYED_PATTERN = rf"(?s)\A\[([^,]*+,){{{len(_HEADERS)}}}.*\]\z"
_STRIP_BRACKETS_SQL = "substring(content, 2, length(content) - 2)"


def parse_exports(messages: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Parse each export into typed columns, quarantining malformed text messages."""
    raw_fields = F.split(F.expr(_STRIP_BRACKETS_SQL), ",", len(_EXPORT_FIELDS)).alias(
        "pieces"
    )
    typed_fields = (
        parse_nullable_field(F.col("pieces")[index]).cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(_EXPORT_FIELDS.items())
    )
    return (
        _validate_and_quarantine(messages, _EXPORT_PATTERN, quarantine)
        .select("message_id", raw_fields)
        .select("message_id", *typed_fields)
    )


def unwrap_relayed(messages: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Return each relayed message's `relay_id` and original envelope, quarantining malformed text messages."""
    stripped = _validate_and_quarantine(
        messages, _RELAYED_PATTERN, quarantine
    ).selectExpr("message_id AS relay_id", f"{_STRIP_BRACKETS_SQL} AS inside")
    with_headers = stripped.withColumn(
        "headers", F.substring_index("inside", ",", -len(_HEADERS))
    )
    body = parse_nullable_field(
        F.expr("left(inside, length(inside) - length(headers) - 1)")
    ).alias("content")
    headers = (
        parse_nullable_field(F.split("headers", ",")[index]).alias(name)
        for index, name in enumerate(_HEADERS)
    )
    return with_headers.select("relay_id", body, *headers)


def row_text_parse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse text messages on the `exports` queue into typed rows, with `parsed` false for quarantined messages."""
    quarantine = Quarantine(
        spark, f"{work_dir or new_scratch_path(spark, 'exports')}/quarantine"
    )
    parsed = parse_exports(
        read_table(spark, data_dir, "messages").filter(EXPORTS.matches()), quarantine
    )
    unparsed = quarantine.read().selectExpr("message_id", "false AS parsed")
    return unparsed.unionByName(
        parsed.withColumn("parsed", F.lit(True)), allowMissingColumns=True
    )


def relay_unwrap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract the original envelopes from messages on the `invoices.relay` topic."""
    quarantine = Quarantine(
        spark, f"{work_dir or new_scratch_path(spark, 'unwrap')}/quarantine"
    )
    return unwrap_relayed(
        read_table(spark, data_dir, "messages").filter(INVOICE_RELAY.matches()),
        quarantine,
    )


def _validate_and_quarantine(
    messages: DataFrame, pattern: str, quarantine: Quarantine
) -> DataFrame:
    text_messages = messages.filter(IS_TEXT)
    matches_pattern = F.col("content").rlike(pattern).eqNullSafe(True)
    quarantine.add_new(
        deduplicate_messages(text_messages.filter(~matches_pattern)), MALFORMED
    )
    return deduplicate_messages(text_messages.filter(matches_pattern))
