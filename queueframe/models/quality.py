"""Report model evaluation metrics on holdout messages."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from queueframe.storage.workspace import save_once

log = logging.getLogger(__name__)


def report_quality(
    spark: SparkSession, folder: str, metric_name: str, value: float | None
) -> None:
    """Log a metric and save it next to the model in the one-row `quality` table. None means insufficient data."""
    log.info("%s on the later messages: %s", metric_name, value)
    metric_row = spark.range(1, numPartitions=1).select(
        F.lit(metric_name).alias("measure"), F.lit(value).cast("double").alias("value")
    )
    save_once(spark, f"{folder}/quality", metric_row.write.parquet)
