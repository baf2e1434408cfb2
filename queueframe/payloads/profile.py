"""Profile the fields and types in each destination's JSON bodies to detect schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.functions.json_body import (
    json_type,
    looks_like_json_object,
    with_json_object,
)
from queueframe.messages import IS_TEXT, deduplicate_messages
from queueframe.sources.tables import read_table


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last arrival times per destination, top-level field and JSON type."""
    parsed = with_json_object(
        deduplicate_messages(
            messages.filter(f"{IS_TEXT} AND {looks_like_json_object()}")
        )
    )
    fields = parsed.selectExpr(
        "queue",
        "enqueued_at",
        "explode(CAST(body AS map<string, variant>)) AS (field, value)",
    )
    return fields.groupBy("queue", "field", json_type("value").alias("json_type")).agg(
        F.expr("count(*) AS messages"),
        F.expr("min(enqueued_at) AS first_at"),
        F.expr("max(enqueued_at) AS last_at"),
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON field profile for all destinations."""
    return profile_fields(read_table(spark, data_dir, "messages"))
