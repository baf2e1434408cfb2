"""Validate JSON bodies against a job's required fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.functions.json_body import exceeds_parser_limits, with_json_fields
from queueframe.messages import IS_NOT_TEXT
from queueframe.storage.quarantine import BEYOND_LIMITS, INCOMPLETE, MALFORMED, NOT_TEXT

IS_VALID = "reason IS NULL"
IS_INVALID = "reason IS NOT NULL"


def with_validated_fields(
    messages: DataFrame, schema: str, completeness_predicate: str
) -> DataFrame:
    """Add the fields declared in `schema` and a rejection `reason`, which is null for valid messages.

    `completeness_predicate` is a SQL condition on the parsed fields. A body that exceeds the parser's
    limits is reported as `BEYOND_LIMITS` rather than `MALFORMED`.
    """
    reason = (
        F.when(F.expr(IS_NOT_TEXT), NOT_TEXT)
        .when(
            ~F.col("well_formed"),
            F.when(exceeds_parser_limits(), BEYOND_LIMITS).otherwise(MALFORMED),
        )
        .when(F.expr(f"({completeness_predicate}) IS NOT TRUE"), INCOMPLETE)
    )
    return (
        with_json_fields(messages, schema)
        .withColumn("reason", reason)
        .drop("well_formed")
    )
