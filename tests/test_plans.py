"""Tests that skew-resistant transformations match reference results computed in plain Python."""

from __future__ import annotations

from collections import Counter
from unittest.mock import patch

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from queueframe.operators.idle_gaps import assign_batches
from queueframe.plans import chains, copies, narrowing, running
from queueframe.plans.bursts import SPAN_SCHEMA, merge_spans
from queueframe.plans.extent import TimeCoverage
from queueframe.plans.running import RunningAggregate, with_running_aggregates
from queueframe.sources.drain import drain
from tests.support import (
    START_TIME,
    at,
    frame,
    message,
    collect_rows,
    collect_sorted_values,
)

few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from("aaab"), st.none() | st.integers(-5, 5)),
        min_size=20,
        max_size=60,
    )
)
def test_running_aggregates_across_slices(spark, small_groups_count_as_large, cells):
    rows = [
        (key, position, value)
        for position, (key, value) in enumerate([*cells, ("c", 1)])
    ]
    result = with_running_aggregates(
        frame(spark, rows + rows[:7], "key string, position int, value int"),
        ["key"],
        before=RunningAggregate("sum", "value", ["position"]),
        after=RunningAggregate("min", "value", [F.desc("position")]),
        overall=RunningAggregate("max", "value"),
    )

    def aggregate(agg_func, key, in_window):
        values = [
            value
            for row_key, position, value in rows
            if row_key == key and in_window(position) and value is not None
        ]
        return agg_func(values) if values else None

    assert collect_rows(result) == Counter(
        (
            key,
            current_position,
            value,
            aggregate(sum, key, current_position.__gt__),
            aggregate(min, key, current_position.__lt__),
            aggregate(max, key, lambda _: True),
        )
        for key, current_position, value in rows
    )


def test_slice_size_stays_bounded_for_large_groups(spark, small_groups_count_as_large):
    skewed_df = spark.range(1000).selectExpr("'hot' AS key", "id")
    slicing_patch = patch.object(
        running, "with_running_in_slices", wraps=running.with_running_in_slices
    )
    with patch.object(running, "ROWS_PER_SLICE", 10), slicing_patch as spy:
        result = with_running_aggregates(
            skewed_df, ["key"], before=RunningAggregate("max", "id", ["id"])
        )
    assert collect_rows(result, "id", "before") == Counter(
        (n, n - 1 if n else None) for n in range(1000)
    )
    assert (
        max(
            collect_sorted_values(
                spy.call_args.args[0].groupBy("_slice").count(), "count"
            )
        )
        <= 20
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-300, 300), st.sampled_from([0, 0, 1, 150])),
        min_size=5,
        max_size=30,
    )
)
def test_spans_merge_into_bursts_across_slices(spark, starts):
    micros_per_second = 1_000_000
    spans = sorted(
        (start * micros_per_second, (start + duration) * micros_per_second)
        for start, duration in starts
    )
    bursts: list[list] = []
    for start_us, end_us in spans:
        if bursts and start_us - bursts[-1][2] <= 1000:
            bursts[-1][2:] = max(bursts[-1][2], end_us), bursts[-1][3] + 1, 0
        else:
            bursts.append(["q", start_us, end_us, 1, 0])
    merged_df = merge_spans(
        frame(
            spark,
            [("q", start_us, end_us, 1, 0) for start_us, end_us in spans],
            SPAN_SCHEMA,
        ),
        gap_ms=1,
    )
    assert collect_rows(merged_df) == Counter(map(tuple, bursts))


def test_gap_equal_to_interval_does_not_start_new_batch(spark):
    messages_df = frame(
        spark,
        [message(str(ms), enqueued_at=at(milliseconds=ms)) for ms in (0, 1000, 2001)],
    )
    assert set(
        collect_rows(
            assign_batches(messages_df), "message_id", "batch_id", "batch_size"
        )
    ) == {
        ("0", 0, 2),
        ("1000", 0, 2),
        ("2001", 1, 1),
    }


def test_assign_batches_deduplicates_messages(spark):
    messages_df = frame(
        spark,
        [
            message(str(ms), enqueued_at=at(milliseconds=ms))
            for ms in (0, 0, 0, 900, 5000, 5000)
        ],
    )
    expected = {("0", 0, 2): 1, ("900", 0, 2): 1, ("5000", 1, 1): 1}
    assert (
        collect_rows(
            assign_batches(messages_df), "message_id", "batch_id", "batch_size"
        )
        == expected
    )


def test_drain_stops_at_first_idle_timeout_unless_timeout_is_zero(spark):
    messages_df = frame(
        spark,
        [
            message(str(ms), enqueued_at=at(milliseconds=ms))
            for ms in (-9000, 3000, 6000, 9001, 9002)
        ],
    )

    def get_drained_ids(**options):
        return collect_sorted_values(
            drain(messages_df, {"queue": "orders", **options}, START_TIME), "messageId"
        )

    assert get_drained_ids() == ["-9000", "3000", "6000"]
    assert get_drained_ids(**{"receiver.timeout": 2999}) == ["-9000"]
    assert len(get_drained_ids(**{"receiver.timeout": 0})) == 5


def test_find_chain_roots_handles_long_chains_and_cycles_without_broadcast(spark):
    parents = {f"chain{n}": f"chain{n - 1}" for n in range(100)}
    parents |= {
        "ring0": "ring1",
        "ring1": "ring2",
        "ring2": "ring0",
        "tail": "ring1",
        "self": "self",
        "alone": None,
    }
    with patch.object(narrowing, "BROADCAST_KEYS", 0):
        roots = chains.find_chain_roots(
            frame(spark, parents.items(), "id string, parent string"), "id", "parent"
        )
    expected = {(f"chain{n}", "chain0", n) for n in range(100)} | {
        ("self", "self", 0),
        ("alone", "alone", 0),
    }
    assert set(collect_rows(roots)) == expected | {
        (name, None, None) for name in ("ring0", "ring1", "ring2", "tail")
    }


def test_time_coverage_merges_consecutive_days_and_isolates_outlier(spark):
    hours_df = spark.range(24 * 400).union(spark.range(-240, -239))
    coverage = TimeCoverage(
        hours_df.selectExpr("timestamp_seconds(id * 3600) AS enqueued_at")
    )
    assert (len(coverage.days()), coverage.covers("t").count("BETWEEN")) == (401, 2)
    candidates_df = spark.range(-300, 24 * 401).selectExpr(
        "id", "id * 3600 * 1000000 AS t"
    )
    assert collect_rows(
        candidates_df.filter(coverage.covers("t")), "id"
    ) == collect_rows(hours_df, "id")
    assert candidates_df.filter(TimeCoverage(frame(spark, [])).covers("t")).isEmpty()


def test_prefilter_matches_keys_across_int_and_bigint(spark):
    keys_df = frame(spark, [(3,), (3,), (None,), (99,)], "id int")
    assert collect_sorted_values(
        narrowing.prefilter_by_keys(spark.range(10), "id", keys_df), "id"
    ) == [3]


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts_df = frame(
        spark,
        [("hot", 1001), (None, 2), ("none", 0), ("less", -1)],
        "text string, copies bigint",
    )
    with patch.object(copies, "COPIES_PER_CHUNK", 10):
        repeated_df = copies.repeat_rows(counts_df)
    assert collect_rows(repeated_df) == {("hot",): 1001, (None,): 2}
    assert (
        repeated_df.filter("text = 'hot'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )
