"""Convert any table to messages by mapping its columns to the envelope schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import Destination, queue
from queueframe.sources.tables import read_table

ID_PREFIX = "ID:"


def to_envelope(
    df: DataFrame,
    destination: Destination,
    content: str,
    message_id: str,
    correlation_id: str | None = None,
    jms_type: str | None = None,
) -> DataFrame:
    """Build one envelope per row, casting the mapped columns to strings. Nulls and unmapped headers stay null."""
    missing = [
        name
        for name in (content, message_id, correlation_id, jms_type)
        if name and name not in df.columns
    ]
    if missing:
        raise ValueError(
            f"The mapping names missing columns {missing}; the table has {df.columns}"
        )

    def cast_to_string(name: str | None) -> Column:
        return (df[f"`{name}`"] if name else F.lit(None)).cast("string")

    return df.select(
        cast_to_string(content).alias("content"),
        cast_to_string(correlation_id).alias("correlationId"),
        cast_to_string(jms_type).alias("jmsType"),
        F.concat(F.lit(ID_PREFIX), cast_to_string(message_id)).alias("messageId"),
        F.lit(destination.uri).alias("queue"),
    )


def message_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the `events` table to messages for the `events` queue, using `user_id` as the correlation id."""
    events = read_table(spark, data_dir, "events")
    return to_envelope(
        events,
        queue("events"),
        content="props",
        message_id="event_id",
        correlation_id="user_id",
        jms_type="event_type",
    )
