"""Row counts and time ranges of a micro-batch, used to prune lookups against a long history."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from queueframe.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, floor_div
from queueframe.plans.narrowing import prefilter_by_keys

# Ranges at most this far apart are merged, so even a multi-year backlog needs only one range predicate.
_NEGLIGIBLE_GAP_US = MICROS_PER_HOUR


class TimeCoverage:
    """The time ranges covered by a DataFrame, padded by a margin. They are computed lazily and cached.

    There is one range per day regardless of row count, so a late-arriving row does not pull in all
    the days in between.
    """

    def __init__(
        self, df: DataFrame, time_column: str = "enqueued_at", margin_us: int = 0
    ) -> None:
        self._rows = df
        self._time_us = f"unix_micros({time_column})"
        self._margin_us = margin_us

    def days(self) -> list[str]:
        """Return the sorted UTC dates that the ranges overlap."""
        epoch_days = {
            epoch_day
            for time_range in self._stretches
            for epoch_day in range(
                time_range.first_us // MICROS_PER_DAY,
                time_range.last_us // MICROS_PER_DAY + 1,
            )
        }
        return [
            (date(1970, 1, 1) + timedelta(days=epoch_day)).isoformat()
            for epoch_day in sorted(epoch_days)
        ]

    def bounds(self) -> tuple[int, int] | None:
        """Return the inclusive bounds of all ranges in epoch microseconds, or None if there are no rows."""
        return (
            (self._stretches[0].first_us, self._stretches[-1].last_us)
            if self._stretches
            else None
        )

    def overlaps(self, first_us: int, last_us: int) -> bool:
        """Return whether the given inclusive interval overlaps any range."""
        return any(
            time_range.first_us <= last_us and first_us <= time_range.last_us
            for time_range in self._stretches
        )

    def covers(self, micros_column: str) -> str:
        """Build a SQL predicate matching times within the ranges. Parquet checks it against each file's statistics."""
        ranges: list[tuple[int, int]] = []
        for time_range in self._stretches:
            should_merge = (
                ranges and time_range.first_us - ranges[-1][1] <= _NEGLIGIBLE_GAP_US
            )
            ranges.append(
                (
                    ranges.pop()[0] if should_merge else time_range.first_us,
                    time_range.last_us,
                )
            )
        predicates = (
            f"{micros_column} BETWEEN {first}L AND {last}L" for first, last in ranges
        )
        return f"({' OR '.join(predicates) or 'false'})"

    def narrow(self, history: DataFrame, key: str = "message_id") -> DataFrame:
        """Prefilter `history` by the keys in this batch. The result may still include non-matching rows."""
        return prefilter_by_keys(
            history,
            key,
            self._rows.select(key),
            sum(time_range.size for time_range in self._stretches),
        )

    @cached_property
    def _stretches(self) -> list[Row]:
        by_day = self._rows.groupBy(
            floor_div(self._time_us, MICROS_PER_DAY).alias("day")
        )
        daily_ranges = by_day.agg(
            F.expr("count(*) AS size"),
            F.expr(f"min({self._time_us}) - {self._margin_us}L AS first_us"),
            F.expr(f"max({self._time_us}) + {self._margin_us}L AS last_us"),
        )
        return sorted(daily_ranges.collect(), key=lambda time_range: time_range.day)
