"""Select the min or max row per key, using partial aggregation to reduce rows before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by `order`. Nulls sort first, and strings compare by code point."""
    return _extreme_row_per_key(rows, keys, order, F.max)


def min_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order`."""
    return _extreme_row_per_key(rows, keys, order, F.min)


def _extreme_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_columns)).alias("_winner")
    )
    return aggregated.select(*keys, "_winner.*").select(rows.columns)
