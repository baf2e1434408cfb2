"""Assign rows to ranges within their group without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.storage.workspace import materialize


class RangePartitioner:
    """Partitions each `group` into ranges of `position`. Both columns must be non-null.

    Each row of `upper_bounds` is the inclusive end of a range, and one more range follows a group's last bound.
    The bounds are broadcast, so their number must be small.
    """

    def __init__(self, upper_bounds: DataFrame) -> None:
        self._ends = materialize(
            upper_bounds.groupBy("group").agg(
                F.sort_array(F.collect_set("position")).alias("_ends")
            )
        )
        (self._most,) = self._ends.agg(F.max(F.size("_ends"))).first()

    def number(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add each row's zero-based range index as `output_column`, using binary search."""
        indexed = df.join(F.broadcast(self._ends), "group", "left").withColumn(
            output_column, F.lit(0)
        )
        for bit in reversed(range((self._most or 1).bit_length())):
            candidate_index = F.col(output_column) + 2**bit
            exceeds_bound = F.try_element_at("_ends", candidate_index) < F.col(
                "position"
            )
            indexed = indexed.withColumn(
                output_column,
                F.when(exceeds_bound, candidate_index).otherwise(F.col(output_column)),
            )
        return indexed.drop("_ends")
