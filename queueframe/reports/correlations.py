"""Distinct counts and heavy hitters for conversations, identified by correlation id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.functions.times import utc_day
from queueframe.messages import IS_CORRELATED, select_message_metadata
from queueframe.sources.tables import read_table
from queueframe.storage.workspace import materialize

# 2^15 registers give a standard error of about 0.6%.
SKETCH_BITS = 15
HEAVY_HITTER_ONE_IN = 1000


def estimate_conversation_counts(messages: DataFrame) -> DataFrame:
    """Estimate the number of distinct correlation ids per destination and day, per destination, and overall.

    Only HyperLogLog sketches are shuffled. Totals are unions of the daily sketches, so a conversation
    that spans days or destinations is counted once. Duplicate messages do not affect the sketches.
    """
    daily = messages.filter(IS_CORRELATED).groupBy(
        "queue", utc_day("enqueued_at").alias("day")
    )
    sketches = daily.agg(
        F.hll_sketch_agg("correlation_id", SKETCH_BITS).alias("sketch")
    )
    return sketches.rollup("queue", "day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("conversations")
    )


def find_heavy_hitters(
    messages: DataFrame, one_in_n: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return correlation ids that account for at least `1 / one_in_n` of correlated messages, with exact counts."""
    correlated = select_message_metadata(
        messages.filter(IS_CORRELATED), "correlation_id"
    )
    counts = materialize(
        correlated.groupBy("correlation_id").agg(F.count("*").alias("messages"))
    )
    total = counts.agg(F.sum("messages")).first()[0] or 0
    return counts.filter(F.col("messages") >= -(-total // one_in_n))


def distinct_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate number of conversations per destination and day, with totals."""
    return estimate_conversation_counts(read_table(spark, data_dir, "messages"))


def heavy_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report correlation ids with at least 0.1% of correlated traffic, such as those from stuck producers."""
    return find_heavy_hitters(read_table(spark, data_dir, "messages"))
