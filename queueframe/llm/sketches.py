"""Mergeable quantile sketches stored as DataFrames of logarithmic bucket counts (DDSketch, Masson et al., 2019).

Merging sums the bucket counts, so a sketch is independent of row order and partitioning, and sketches
from separate runs can be unioned and merged. Quantiles have a relative error of at most `ACCURACY`.
Values from 1e-9 to 1e9 fit in about 2,000 buckets, regardless of row count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 0.01

_GAMMA = (1 + ACCURACY) / (1 - ACCURACY)


def sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of a non-negative column for each group, ignoring nulls.

    Returns `group_cols`, `bucket` (null for zero) and the count `n`.
    """
    bucket = F.when(F.col(value_col) > 0, F.ceil(F.log(value_col) / math.log(_GAMMA)))
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll sketches up to `group_cols` by summing their bucket counts."""
    return sketches_df.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches_df: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's value count `n` and one approximate quantile column per entry in `probabilities`.

    Each quantile is the smallest bucket value whose cumulative fraction reaches the given probability.
    """
    window = Window.partitionBy(*group_cols)
    bucket_value = F.coalesce(
        2 * F.pow(F.lit(_GAMMA), "bucket") / (_GAMMA + 1), F.lit(0.0)
    )
    cdf = F.sum("n").over(window.orderBy(F.asc_nulls_first("bucket"))) / F.sum(
        "n"
    ).over(window)
    return (
        sketches_df.withColumn("reached", cdf)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n"),
            *(
                F.min(F.when(F.col("reached") >= p, bucket_value)).alias(name)
                for name, p in probabilities.items()
            ),
        )
    )
