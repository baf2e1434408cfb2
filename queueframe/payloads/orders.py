"""Parse JSON order messages and aggregate their line items by SKU."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import queue
from queueframe.functions.json_body import json_integer, json_string, with_json_object
from queueframe.functions.numbers import WIDE_INTEGER, safe_sum
from queueframe.messages import IS_TEXT
from queueframe.plans.extremes import min_row_per_key
from queueframe.sources.tables import read_table

ORDERS = queue("orders")
PAYMENTS = queue("payments")


def line_totals(messages: DataFrame) -> DataFrame:
    """Return the order count, total units and total value per SKU, using only each order's earliest message."""
    body = F.col("body")
    lines = F.transform(
        F.expr("try_variant_get(body, '$.lines', 'array<variant>')"), _parse_order_line
    )
    orders = with_json_object(messages.filter(IS_TEXT)).select(
        json_integer(body, "order_id").alias("order_id"),
        "enqueued_at",
        "message_id",
        lines.alias("lines"),
    )
    deduplicated_orders = min_row_per_key(
        orders.filter("order_id IS NOT NULL"),
        ["order_id"],
        ["enqueued_at", "message_id"],
    )
    line_items = deduplicated_orders.selectExpr("order_id", "inline(lines)").dropna()
    return line_items.groupBy("sku").agg(
        F.countDistinct("order_id").alias("orders"),
        safe_sum("qty").alias("units"),
        safe_sum(f"CAST(qty AS {WIDE_INTEGER}) * unit_cents").alias("value_cents"),
    )


def order_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-SKU totals for the `orders` queue."""
    return line_totals(read_table(spark, data_dir, "messages").filter(ORDERS.matches()))


def _parse_order_line(line: Column) -> Column:
    numeric_fields = (
        json_integer(line, name).alias(name) for name in ("qty", "unit_cents")
    )
    return F.struct(json_string(line, "sku").alias("sku"), *numeric_fields)
