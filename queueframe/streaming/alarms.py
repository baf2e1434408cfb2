"""Sensor alarms with hysteresis: an alarm opens at an upper threshold and closes only at a lower one."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import folder_name, topic
from queueframe.functions.times import JSON_TIME_FORMATS, utc_day
from queueframe.messages import IS_TEXT, event_time
from queueframe.plans.extent import TimeCoverage
from queueframe.plans.running import RunningAggregate, with_running_aggregates
from queueframe.sources.tables import stream_table
from queueframe.storage.files import HadoopFileSystem
from queueframe.storage.store import MessageStore
from queueframe.storage.workspace import (
    run_in_parallel,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from queueframe.streaming.job import MessageJob
from queueframe.streaming.telemetry import READING_PATTERN, TELEMETRY

ALARM_SCHEMA = "message_id string, device string, opened_at timestamp, closed_at timestamp, peak decimal(11,2)"
# `change` is `new`, `changed` or `withdrawn`. Published change events use the same schema for their JSON body.
CHANGE_SCHEMA = f"{ALARM_SCHEMA}, change string, batch_id bigint"

_READING_SCHEMA = "device string, message_id string, value decimal(11,2)"
# Daily stats per device: timestamps of the first and last readings, and of the first and last low readings.
_DAY_SCHEMA = "device string, day date, first_at timestamp, last_at timestamp, first_low timestamp, last_low timestamp"


@dataclass(frozen=True)
class AlarmRule:
    """Thresholds for `metric`: readings >= `opens_at` are high, those <= `closes_at` are low, others are ignored."""

    metric: str = "load"
    opens_at: Decimal | int = 80
    closes_at: Decimal | int = 60

    def __post_init__(self) -> None:
        if self.closes_at >= self.opens_at:
            raise ValueError("An alarm must close below the value at which it opens")

    def is_high(self) -> Column:
        return F.col("value") >= self.opens_at

    def is_low(self) -> Column:
        return F.col("value") <= self.closes_at


def find_alarms(readings: DataFrame, rule: AlarmRule, *group_cols: str) -> DataFrame:
    """Find alarms per device and `group_cols` in a materialized table of readings.

    `readings` must have `device`, `message_id`, `read_at` and `value` columns. An alarm is a run of high readings
    between consecutive low ones, ordered by time and ID, so readings are grouped by the preceding low reading.
    That key is a running maximum, which can be computed across many tasks even for a single device.
    """
    keys = ["device", *group_cols]
    sort_key = F.struct("read_at", "message_id")
    flagged = readings.filter(rule.is_high() | rule.is_low()).withColumn(
        "low", F.when(rule.is_low(), sort_key)
    )
    runs = with_running_aggregates(
        flagged, keys, after=RunningAggregate("max", "low", ["read_at", "message_id"])
    )
    run_stats = runs.groupBy(*keys, "after").agg(
        F.min(F.when(rule.is_high(), sort_key)).alias("opening"),
        F.max("low.read_at").alias("closed_at"),
        F.max("value").alias("peak"),
    )
    alarms = run_stats.filter("opening IS NOT NULL")
    return alarms.selectExpr(
        "opening.message_id", *keys, "opening.read_at AS opened_at", "closed_at", "peak"
    )


class TelemetryAlarms(MessageJob):
    """Maintains `alarms` from a stream of `device,metric,value` readings and publishes each change to a topic.

    Readings are processed by event time, however late they arrive. A late high reading may open an alarm
    earlier, which withdraws the original alarm, and a late low reading may split an alarm in two.

    A low reading always resets the alarm state. For each affected device and day, a batch therefore loads only the
    stored readings between the surrounding low readings. It computes alarms with and without the new readings and
    writes the difference to `changes`. A `folder` populated under a different rule is rejected, because it
    contains only the readings relevant to that rule.
    """

    def __init__(
        self,
        messages: DataFrame,
        store: MessageStore,
        topic_name: str = "alarms",
        rule: AlarmRule = AlarmRule(),
        folder: str | None = None,
    ) -> None:
        super().__init__(_readings(messages, rule), folder)
        self.store = store
        self.destination = topic(topic_name)
        self.rule = rule
        self.changes = self._append_table("changes", CHANGE_SCHEMA)
        self._latest = self._merge_table("alarms", CHANGE_SCHEMA, _get_latest_changes)
        self._days = self._merge_table("days", _DAY_SCHEMA, _merge_daily_stats)
        self._readings = self._ledger("readings", _READING_SCHEMA, "read_at")
        self._require_same_rule()

    def alarms(self) -> DataFrame:
        """Return one row per alarm with its opening reading's ID and time, closing time (if any) and peak value."""
        return (
            self._latest.read()
            .filter("change != 'withdrawn'")
            .drop("change", "batch_id")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        low_at = F.when(self.rule.is_low(), F.col("read_at"))
        time_cols = {
            "first_at": F.col("read_at"),
            "last_at": F.col("read_at"),
            "first_low": low_at,
            "last_low": low_at,
        }
        daily_stats = _merge_daily_stats(
            batch.withColumns({"day": utc_day("read_at"), **time_cols})
        )
        # Write the changes first and only once, since the tables below may already be updated on replay.
        if not self.changes.contains(batch_id):
            with scratch_scope():
                self.changes.append(
                    self._find_changes(batch, daily_stats, batch_id), batch_id
                )
        changes = self.changes.read([batch_id])
        outgoing = changes.select(
            F.to_json(F.struct("*"), JSON_TIME_FORMATS).alias("content"),
            F.col("device").alias("correlation_id"),
            F.concat(F.lit("alarm."), "change").alias("jms_type"),
        )
        run_in_parallel(
            self.spark,
            lambda: self._latest.merge(changes, batch_id),
            lambda: self._days.merge(daily_stats, batch_id),
            lambda: self._readings.record(batch, batch_id),
            lambda: self.store.send(outgoing, self.destination, self.writer, batch_id),
        )

    def _require_same_rule(self) -> None:
        thresholds = (
            Decimal(threshold).normalize()
            for threshold in (self.rule.opens_at, self.rule.closes_at)
        )
        rule_key = folder_name(
            " ".join(
                [self.rule.metric, *(f"{threshold:f}" for threshold in thresholds)]
            )
        )
        fs = HadoopFileSystem(self.spark, self.folder)
        if set(fs.names(f"{self.folder}/_rule/*")) - {rule_key}:
            raise ValueError(
                f"{self.folder} holds the alarms of another rule; give the job a new folder"
            )
        fs.mark(f"{self.folder}/_rule/{rule_key}")

    def _find_changes(
        self, batch: DataFrame, daily_stats: DataFrame, batch_id: int
    ) -> DataFrame:
        readings = batch.drop("enqueued_at").withColumn("is_now", F.lit(True))
        if batch_id > 0:
            history = self._around(daily_stats, batch_id).withColumn(
                "is_now", F.explode(F.lit([False, True]))
            )
            readings = readings.unionByName(history)
        # An alarm truncated at the edge of a lookup range is truncated in both versions, so no change is emitted.
        alarm = F.struct("device", "opened_at", "closed_at", "peak")
        is_current = F.col("is_now")
        versions = F.max(F.when(~is_current, alarm)).alias("was"), F.max(
            F.when(is_current, alarm)
        ).alias("now")
        compared = (
            find_alarms(materialize(readings), self.rule, "is_now")
            .groupBy("message_id")
            .agg(*versions)
        )
        changed = compared.filter("NOT was <=> now").withColumn(
            "alarm", F.coalesce("now", "was")
        )
        change_type = "CASE WHEN was IS NULL THEN 'new' WHEN now IS NULL THEN 'withdrawn' ELSE 'changed' END AS change"
        return changed.selectExpr(
            "message_id", "alarm.*", change_type, f"{batch_id}L AS batch_id"
        )

    def _around(self, batch_stats: DataFrame, batch_id: int) -> DataFrame:
        """Return stored readings between the low readings that surround the new ones, per affected device and day."""
        stored_stats = self._days.read().join(batch_stats, "device", "left_semi")
        # These arrays grow with the number of days per device, not the number of readings.
        low_times = F.concat(
            F.collect_list("first_low"), F.collect_list("last_low")
        ).alias("lows")
        days = F.collect_list(F.struct("day", "first_at", "last_at")).alias("days")
        device_stats = materialize(stored_stats.groupBy("device").agg(low_times, days))
        ranges = batch_stats.join(device_stats, "device").selectExpr(
            "device",
            "array_max(filter(lows, low -> low < first_at)) AS since",
            "array_min(filter(lows, low -> low > last_at)) AS until",
        )
        overlap_expr = "inline(filter(days, day -> greatest(day.first_at, since) <= least(day.last_at, until)))"
        day_ranges = (
            ranges.distinct()
            .join(device_stats, "device")
            .selectExpr("device", "since", "until", overlap_expr)
        )
        bounds = F.expr("min(greatest(first_at, since)) AS since"), F.expr(
            "max(least(last_at, until)) AS until"
        )
        lookup_ranges = materialize(day_ranges.groupBy("device", "day").agg(*bounds))
        coverage = TimeCoverage(
            lookup_ranges.selectExpr("explode(array(since, until)) AS read_at"),
            "read_at",
        )
        history = self._readings.before(batch_id, coverage).withColumn(
            "day", utc_day("read_at")
        )
        in_range = history.join(lookup_ranges, ["device", "day"]).filter(
            "read_at BETWEEN since AND until"
        )
        return in_range.drop("day", "since", "until")


def telemetry_alarms(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return device load alarms, which open at 80 and close at 60, and publish each change."""
    folder = work_dir or new_scratch_path(spark, "telemetry-alarms")
    readings = stream_table(spark, data_dir, "messages").filter(TELEMETRY.matches())
    return (
        TelemetryAlarms(readings, MessageStore(spark, f"{folder}/store"), folder=folder)
        .catch_up()
        .alarms()
    )


def _readings(messages: DataFrame, rule: AlarmRule) -> DataFrame:
    """Parse readings of the rule's metric from messages, keeping only high and low ones."""
    fields = F.when(F.col("content").rlike(READING_PATTERN), F.split("content", ","))
    parsed = (
        messages.filter(IS_TEXT)
        .withColumn("fields", fields)
        .filter(F.col("fields")[1] == rule.metric)
    )
    reading_cols = F.expr("fields[0] AS device"), F.expr(
        "CAST(fields[2] AS decimal(11,2)) AS value"
    )
    readings = parsed.select(
        "message_id", "enqueued_at", event_time().alias("read_at"), *reading_cols
    )
    return readings.filter(rule.is_high() | rule.is_low())


def _merge_daily_stats(rows: DataFrame) -> DataFrame:
    min_aggs = (F.min(name).alias(name) for name in ("first_at", "first_low"))
    return rows.groupBy("device", "day").agg(
        *min_aggs, *(F.max(name).alias(name) for name in ("last_at", "last_low"))
    )


def _get_latest_changes(rows: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*rows.columns), "batch_id")
    return rows.groupBy("message_id").agg(latest.alias("latest")).select("latest.*")
