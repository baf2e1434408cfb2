"""Trace message lineage through correlation ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.messages import select_message_metadata
from queueframe.plans.chains import find_chain_roots
from queueframe.sources.tables import read_table


def build_lineage(messages: DataFrame) -> DataFrame:
    """Return each message's `root_id`, `root_queue` and `depth` in its correlation chain.

    A message's correlation id references its parent. All three columns are null for a message
    that is part of a cycle or whose chain leads into one.
    """
    edges = select_message_metadata(
        messages, "queue", F.expr("nullif(correlation_id, '') AS parent_id")
    )
    roots = find_chain_roots(edges, "message_id", "parent_id", ["queue"])
    return roots.selectExpr(
        "message_id", "root_id", "root_queue", "CAST(depth AS int) AS depth"
    )


def message_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root and depth of every message."""
    return build_lineage(read_table(spark, data_dir, "messages"))
