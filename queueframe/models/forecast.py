"""Forecast daily message volumes for consumer capacity planning."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queueframe.destinations import ALL_QUEUES, ALL_TOPICS
from queueframe.functions.times import timestamp_literal, utc_day
from queueframe.messages import select_message_metadata
from queueframe.sources.tables import read_table
from queueframe.storage.workspace import materialize

# Weight of a destination's own weekday seasonality when blended with the global seasonality.
DESTINATION_SEASONALITY_WEIGHT = 0.2


def daily_counts(messages: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count messages per destination and day in the date range, zero-filling missing days for active destinations."""
    start = timestamp_literal(start_date.isoformat())
    end = timestamp_literal(_add_days(end_date).isoformat())
    in_period = messages.filter(
        (F.col("enqueued_at") >= start) & (F.col("enqueued_at") < end)
    )
    counts = (
        select_message_metadata(in_period, "queue", utc_day("enqueued_at").alias("day"))
        .groupBy("queue", "day")
        .count()
    )
    counts_by_day = counts.groupBy("queue").agg(
        F.expr("map_from_entries(collect_list(struct(day, count))) AS counts")
    )
    return counts_by_day.select(
        "queue", "counts", _days(start_date, end_date)
    ).selectExpr("queue", "day", "coalesce(counts[day], 0) AS messages")


def forecast(history: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Forecast each destination's `expected` daily volume as its baseline level times a weekday factor.

    A few weeks of history give noisy estimates for a bursty destination, so its factors are shrunk
    toward the global seasonality. Weekdays missing from the history use a factor of 1.
    """
    weekday_means = history.groupBy("queue", F.expr("weekday(day) AS weekday")).agg(
        F.avg("messages").alias("typical")
    )
    queue_stats = materialize(
        weekday_means.withColumn(
            "level", F.avg("typical").over(Window.partitionBy("queue"))
        )
    )
    global_factors = queue_stats.groupBy("weekday").agg(
        F.expr("sum(typical) / sum(level) AS shared_factor")
    )
    horizon = (
        queue_stats.groupBy("queue")
        .agg(F.max("level").alias("level"))
        .select("*", _days(start_date, end_date))
    )
    factors = (
        horizon.withColumn("weekday", F.weekday("day"))
        .join(queue_stats.drop("level"), ["queue", "weekday"], "left")
        .join(global_factors, "weekday", "left")
    )
    blend_expr = f"{DESTINATION_SEASONALITY_WEIGHT} * typical + {1 - DESTINATION_SEASONALITY_WEIGHT} * level * shared_factor"
    return factors.selectExpr(
        "queue", "day", f"coalesce({blend_expr}, level) AS expected"
    )


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 1, 23),
    horizon_days: int = 7,
) -> DataFrame:
    """Fit on `start_date` through `end_date` and forecast the next `horizon_days` for every queue and topic."""
    messages = read_table(spark, data_dir, "messages").filter(
        ALL_QUEUES.matches() | ALL_TOPICS.matches()
    )
    return forecast(
        daily_counts(messages, start_date, end_date),
        _add_days(end_date),
        _add_days(end_date, horizon_days),
    )


def _add_days(day: date, days: int = 1) -> date:
    return day + timedelta(days=days)


def _days(start_date: date, end_date: date) -> Column:
    return F.expr(f"explode(sequence(DATE '{start_date}', DATE '{end_date}')) AS day")
