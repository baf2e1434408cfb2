"""Running sum, min and max over groups of any size.

A window function sorts each group in a single task. To avoid that, large groups are range-partitioned
into slices: the window runs within each slice, and a table with one row per slice supplies the
aggregate of the preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from queueframe.storage.workspace import materialize

LARGE_GROUP_SETTING = "spark.queueframe.largeGroupRows"
DEFAULT_LARGE_GROUP_ROWS = 100_000
ROWS_PER_SLICE = 1_000_000

_SAMPLE_HITS = 100
_SLICES_PER_TASK = 4
_MERGE_FUNCTIONS = {
    "sum": lambda carried, local: F.coalesce(carried + local, carried, local),
    "max": F.greatest,
    "min": F.least,
}


@dataclass(frozen=True)
class RunningAggregate:
    """The `sum`, `max` or `min` of the SQL expression `value` over the preceding rows of a group.

    The result is null for the first row by `order`. If `order` is empty, it covers the whole group.
    """

    function: str
    value: str
    order: Sequence[str | Column] = ()

    def aggregate(self, value: str | None = None) -> Column:
        return F.expr(f"{self.function}({value or self.value})")


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], **measures: RunningAggregate
) -> DataFrame:
    """Deduplicate `rows` and add a column for each measure, computed per group. Keys must not be null.

    A measure may reference earlier measures. Small groups need only one shuffle in total. `rows` is
    read more than once, so it should be a scan or a materialized table. Large groups are detected by
    sampling, which affects performance but not results.
    """
    large_groups = _find_large_groups(rows, keys)
    if large_groups.isEmpty():
        return _aggregate_with_windows(rows, keys, measures)
    small_result = _aggregate_with_windows(
        rows.join(large_groups, list(keys), "left_anti"), keys, measures
    )
    large_result = _aggregate_with_range_partitions(
        rows.join(large_groups, list(keys), "left_semi"),
        keys,
        measures,
        _slice_count(large_groups),
    )
    return small_result.unionByName(large_result)


def with_running_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    slice_column: str,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to rows that are already partitioned into slices of bounded size.

    `slice_column` must be non-decreasing in each measure's sort order.
    """
    slice_keys = [*keys, slice_column]
    for name, measure in measures.items():
        slice_totals = rows.groupBy(slice_keys).agg(measure.aggregate().alias("_total"))
        preceding_totals = slice_totals.select(
            *slice_keys,
            measure.aggregate("_total")
            .over(_preceding_rows_window(keys, [slice_column]))
            .alias("_carried"),
        )
        rows = (
            rows.withColumn(
                "_local",
                measure.aggregate().over(
                    _preceding_rows_window(slice_keys, measure.order)
                ),
            )
            .join(preceding_totals, slice_keys, "left")
            .withColumn(
                name,
                _MERGE_FUNCTIONS[measure.function](F.col("_carried"), F.col("_local")),
            )
            .drop("_carried", "_local")
        )
    return rows


def _find_large_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of the large groups, with their estimated row counts in `_rows`."""
    threshold = int(
        rows.sparkSession.conf.get(LARGE_GROUP_SETTING, str(DEFAULT_LARGE_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLE_HITS / threshold)
    sample_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return materialize(
        sample_counts.select(*keys, (F.col("count") / fraction).alias("_rows")).filter(
            F.col("_rows") > threshold
        )
    )


def _slice_count(large_groups: DataFrame) -> int:
    """Return a slice count that gives full parallelism, increased if slices would exceed `ROWS_PER_SLICE`."""
    (total_rows,) = large_groups.agg(F.sum("_rows")).first()
    num_partitions = int(
        large_groups.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        _SLICES_PER_TASK * num_partitions, math.ceil(total_rows / ROWS_PER_SLICE)
    )


def _aggregate_with_windows(
    rows: DataFrame, keys: Sequence[str], measures: dict[str, RunningAggregate]
) -> DataFrame:
    rows = rows.repartition(*keys).distinct()
    for name, measure in measures.items():
        window = (
            _preceding_rows_window(keys, measure.order)
            if measure.order
            else Window.partitionBy(*keys)
        )
        rows = rows.withColumn(name, measure.aggregate().over(window))
    return rows


def _aggregate_with_range_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    measures: dict[str, RunningAggregate],
    num_slices: int,
) -> DataFrame:
    rows, current_order = rows.distinct(), None
    for name, measure in measures.items():
        if not measure.order:
            rows = rows.join(
                materialize(rows.groupBy(*keys).agg(measure.aggregate().alias(name))),
                list(keys),
            )
            continue
        if measure.order is not current_order:
            # Spark resamples the range bounds on each evaluation, so materialize to keep slice ids stable.
            partitioned = rows.repartitionByRange(num_slices, *keys, *measure.order)
            rows = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
            current_order = measure.order
        rows = with_running_in_slices(rows, keys, "_slice", **{name: measure})
    return rows.drop("_slice")


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
