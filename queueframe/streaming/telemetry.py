"""Hourly statistics for comma-separated readings on telemetry topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import topic
from queueframe.functions.times import MICROS_PER_HOUR, truncate_timestamp
from queueframe.messages import IS_TEXT, event_time
from queueframe.plans.extent import TimeCoverage
from queueframe.sources.tables import stream_table
from queueframe.storage.quarantine import MALFORMED, QUARANTINE_COLUMNS
from queueframe.storage.workspace import cached, run_in_parallel
from queueframe.streaming.job import MessageJob

TELEMETRY = topic("telemetry.>")

# Each reading has the format device,metric,value.
READING_PATTERN = r"\A[^,]+,[^,]+,-?[0-9]{1,9}(\.[0-9]{1,2})?\z"
_HOURLY_KEY_COLUMNS = ["queue", "metric", "hour_start"]
_HOURLY_STATS_SCHEMA = (
    "queue string, metric string, hour_start timestamp, readings bigint, devices bigint, "
    "low decimal(11,2), high decimal(11,2), total decimal(21,2)"
)


class TelemetryWindows(MessageJob):
    """Aggregates readings into the `figures` table by topic, metric and event-time hour.

    A second ledger tracks the devices already seen in each hour. Each batch counts only new devices,
    so the exact distinct device count can be maintained as a simple sum.
    """

    def __init__(self, messages: DataFrame, folder: str | None = None) -> None:
        super().__init__(
            messages.filter(IS_TEXT).select(
                *QUARANTINE_COLUMNS, event_time().alias("read_at")
            ),
            folder,
        )
        self.figures = self._merge_table(
            "figures", _HOURLY_STATS_SCHEMA, _merge_hourly_stats
        )
        self._devices = self._ledger(
            "devices", "queue string, metric string, device string", "hour_start"
        )

    def refine(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn(
            "fields",
            F.when(F.col("content").rlike(READING_PATTERN), F.split("content", ",")),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        readings = batch.filter("fields IS NOT NULL").select(
            "queue",
            F.expr("fields[0] AS device"),
            F.expr("fields[1] AS metric"),
            F.expr("CAST(fields[2] AS decimal(11,2)) AS value"),
            truncate_timestamp("read_at", MICROS_PER_HOUR).alias("hour_start"),
        )
        device_stats = readings.groupBy(*_HOURLY_KEY_COLUMNS, "device").agg(
            F.expr("count(*) AS readings"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("sum(value) AS total"),
        )
        seen = self._devices.before(
            batch_id, TimeCoverage(readings, "hour_start")
        ).withColumn("devices", F.expr("0L"))
        with cached(
            device_stats.join(seen, [*_HOURLY_KEY_COLUMNS, "device"], "left").fillna(
                1, "devices"
            )
        ) as updates:
            run_in_parallel(
                self.spark,
                lambda: self.figures.merge(updates, batch_id),
                lambda: self._devices.record(updates.filter("devices = 1"), batch_id),
                lambda: self.quarantine.add(
                    batch.filter("fields IS NULL"), MALFORMED, batch_id
                ),
            )


def telemetry_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return hourly statistics for all telemetry topics."""
    readings = stream_table(spark, data_dir, "messages").filter(TELEMETRY.matches())
    return TelemetryWindows(readings, work_dir).catch_up().figures.read()


def _merge_hourly_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy(_HOURLY_KEY_COLUMNS).agg(
        F.expr("sum(readings) AS readings"),
        F.expr("sum(devices) AS devices"),
        F.expr("min(low) AS low"),
        F.expr("max(high) AS high"),
        F.expr("CAST(sum(total) AS decimal(21,2)) AS total"),
    )
