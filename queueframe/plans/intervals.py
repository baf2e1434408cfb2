"""Range joins between messages and the periods in which they arrived.

A period belongs to a `queue` and is the half-open interval [`opens_at`, `closes_at`); a null
`closes_at` means it is open-ended. The join keys are destination and day, so a message is compared
only with the periods that overlap its own day, regardless of how long the period history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.functions.times import utc_day
from queueframe.plans.lookups import LookupTable


def explode_periods_by_day(periods: DataFrame, messages: DataFrame) -> DataFrame:
    """Expand each period to one row per `day` it overlaps on which its destination has messages."""
    active_days = messages.select(
        "queue", utc_day("enqueued_at").alias("day")
    ).distinct()
    has_started = utc_day("opens_at") <= F.col("day")
    not_ended = F.col("day") <= utc_day("closes_at")
    return periods.join(active_days, "queue").filter(
        has_started & (F.col("closes_at").isNull() | not_ended)
    )


def join_periods(messages: DataFrame, daily_periods: DataFrame) -> DataFrame:
    """Join each message to the periods from `explode_periods_by_day` that contain its `enqueued_at`."""
    messages_with_day = messages.withColumn("day", utc_day("enqueued_at"))
    joined = LookupTable(daily_periods, "queue", "day").join(
        messages_with_day, "message_id"
    )
    in_period = (
        "enqueued_at >= opens_at AND (closes_at IS NULL OR enqueued_at < closes_at)"
    )
    return joined.filter(in_period).drop("day", "opens_at", "closes_at")
