"""Overflow-safe aggregation of numbers from message bodies, which may be arbitrarily large."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38,0)"


def safe_sum(expression: str) -> Column:
    """Sum a SQL integer expression exactly, returning null on 64-bit overflow instead of failing the job."""
    return F.expr(f"try_cast(try_sum(CAST({expression} AS {WIDE_INTEGER})) AS bigint)")
