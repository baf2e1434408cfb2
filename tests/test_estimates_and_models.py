"""Tests for error bounds of approximate aggregates and model quality on held-out messages."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import pytest

from queueframe.models import message_types, rollback_risk
from queueframe.models.forecast import traffic_forecast
from queueframe.models.shapes import shape_clusters
from queueframe.operators.wire_tap import sample_conversations
from queueframe.reports.backlog import ack_latency_quantiles
from queueframe.reports.correlations import distinct_correlations
from tests.support import (
    at,
    frame,
    message,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    collect_sorted_values,
    write_tables,
)

AFTER_CUTOFF_FILTER = "enqueued_at >= TIMESTAMPTZ '2024-01-21 00:00:00+00'"


@pytest.fixture(params=["sample", "odd"])
def data(request, odd_data):
    return get_sample_data_dir("sf0.01") if request.param == "sample" else odd_data


def test_latency_quantile_rank_error_is_within_half_percent(spark, data):
    latencies_sql = """
        SELECT queue, list(ms ORDER BY ms) FROM (
            SELECT queue, greatest(epoch_us(min(acked_at)) - epoch_us(enqueued_at), 0) // 1000 AS ms
            FROM messages JOIN acks USING (message_id) WHERE starts_with(queue, 'queue://')
            GROUP BY message_id, queue, enqueued_at) GROUP BY queue"""
    exact = dict(collect_rows(run_sql(latencies_sql, data)).keys())
    estimates = collect_rows(ack_latency_quantiles(spark, data))
    assert {(queue, count) for queue, count, *_ in estimates} == {
        (queue, len(ms)) for queue, ms in exact.items()
    }
    for queue, count, *quantiles in estimates:
        for prob, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            low = max(math.floor((prob - 0.005) * count), 1)
            high = min(math.ceil((prob + 0.005) * count) + 1, count)
            assert exact[queue][low - 1] <= estimate <= exact[queue][high - 1]


def test_distinct_correlations_are_within_five_percent_at_every_rollup_level(
    spark, data
):
    counts_sql = """
        SELECT queue, CAST(enqueued_at AS date) AS day, count(DISTINCT correlation_id)
        FROM messages WHERE correlation_id <> '' GROUP BY ROLLUP (queue, day)"""
    exact = {
        (queue, day): count
        for queue, day, count in collect_rows(run_sql(counts_sql, data))
    }
    estimated = {
        (queue, day): count
        for queue, day, count in collect_rows(distinct_correlations(spark, data))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_wire_tap_deterministically_samples_ten_percent_of_conversations_intact(spark):
    correlated = [
        message(f"{conv}.{seq}", correlation_id=f"talk {conv}")
        for conv in range(2000)
        for seq in range(3)
    ]
    uncorrelated = [
        message(f"alone {number}", correlation_id=[None, ""][number % 2])
        for number in range(2000)
    ]
    sampled_ids = collect_sorted_values(
        sample_conversations(frame(spark, correlated + uncorrelated)), "message_id"
    )
    size_counts = Counter(
        Counter(message_id.partition(".")[0] for message_id in sampled_ids).values()
    )
    assert size_counts == pytest.approx({3: 200, 1: 200}, abs=1.5 * math.sqrt(2000))
    assert collect_sorted_values(
        sample_conversations(frame(spark, uncorrelated[::-1])), "message_id"
    ) == [message_id for message_id in sampled_ids if "alone" in message_id]


def test_classifier_predicts_holdout_message_types_from_bodies(spark, folder):
    data_dir = get_sample_data_dir("sf0.01")
    predicted = dict(
        collect_rows(
            message_types.message_type_classifier(spark, data_dir, folder)
        ).keys()
    )
    holdout_sql = f"""SELECT DISTINCT message_id, jms_type
                FROM messages WHERE body_kind = 'text' AND content IS NOT NULL AND {AFTER_CUTOFF_FILTER}"""
    labels = dict(collect_rows(run_sql(holdout_sql, data_dir)).keys())
    assert predicted.keys() == labels.keys()
    correct = [
        predicted[message_id] == label
        for message_id, label in labels.items()
        if label is not None
    ]
    assert sum(correct) / len(correct) >= 0.9
    assert spark.read.parquet(f"{folder}/quality").first().value == pytest.approx(
        sum(correct) / len(correct)
    )


@pytest.mark.parametrize(
    ("label", "expected"), [(None, None), ("", ""), ("only", "only")]
)
def test_classifier_handles_zero_or_one_label_without_leakage(
    spark, tmp_path, label, expected
):
    messages = [
        message("past", "", jms_type=label),
        message("future", "{}", jms_type="new", enqueued_at=at(days=10)),
    ]
    result = message_types.message_type_classifier(
        spark, write_tables(tmp_path, messages=messages)
    )
    assert collect_rows(result) == {("future", expected): 1}


def test_classifier_handles_high_cardinality_labels(spark, tmp_path):
    messages = [
        message(
            f"{day}-{n}",
            f'{{"field_{n}": 1, "shared": 2}}',
            jms_type=f"type {n}",
            enqueued_at=at(days=day),
        )
        for n in range(700)
        for day in (0, 10)
    ]
    result = message_types.message_type_classifier(
        spark, write_tables(tmp_path, messages=messages)
    )
    assert dict(collect_rows(result).keys()) == {
        f"10-{n}": f"type {n}" for n in range(700)
    }


@pytest.mark.parametrize(
    "job", [message_types.message_type_classifier, rollback_risk.rollback_risk_model]
)
def test_model_rerun_is_idempotent_and_rejects_different_cutoff(
    spark, odd_data, folder, job
):
    assert collect_rows(job(spark, odd_data, folder)) == collect_rows(
        job(spark, odd_data, folder)
    )
    with pytest.raises(ValueError, match="other input or settings"):
        job(spark, odd_data, folder, cutoff="2024-01-12")


def test_failed_messages_get_higher_risk_scores(spark, folder):
    data_dir = get_sample_data_dir("sf0.01")
    result = rollback_risk.rollback_risk_model(spark, data_dir, folder)
    risks = dict(collect_rows(result).keys())
    holdout_sql = f"""SELECT DISTINCT message_id, message_id IN (SELECT message_id FROM rollbacks)
                FROM messages WHERE starts_with(queue, 'queue://') AND {AFTER_CUTOFF_FILTER}"""
    failed = dict(collect_rows(run_sql(holdout_sql, data_dir)).keys())
    assert risks.keys() == failed.keys()
    assert all(0 <= risk <= 1 for risk in risks.values())
    positives, negatives = (
        [risks[key] for key in risks if failed[key] == outcome]
        for outcome in (True, False)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
    assert auc >= 0.7
    assert spark.read.parquet(f"{folder}/quality").first().value == pytest.approx(auc)


def test_risk_scores_ignore_rollbacks_after_cutoff(spark, tmp_path):
    messages = [
        message("past"),
        message("future", None, body_kind="bytes", enqueued_at=at(days=10)),
    ]
    post_cutoff_rollbacks = [
        (name, None, at(days=10), None) for name in ("past", "future")
    ]
    without_rollbacks, with_rollbacks = (
        collect_rows(
            rollback_risk.rollback_risk_model(
                spark,
                write_tables(tmp_path / name, messages=messages, rollbacks=rollbacks),
            )
        )
        for name, rollbacks in (("without", []), ("with", post_cutoff_rollbacks))
    )
    assert without_rollbacks == with_rollbacks


def test_forecast_outperforms_per_destination_mean_baseline(spark):
    data_dir = get_sample_data_dir("sf0.1")
    daily_sql = "SELECT queue, CAST(enqueued_at AS date), count(DISTINCT message_id) FROM messages GROUP BY ALL"
    actual = Counter(
        {
            (queue, day): count
            for queue, day, count in collect_rows(run_sql(daily_sql, data_dir))
        }
    )
    model_error = baseline_error = 0.0
    for queue, day, predicted in collect_rows(traffic_forecast(spark, data_dir)):
        mean = (
            sum(
                actual[queue, date(2024, 1, day_of_month)]
                for day_of_month in range(1, 24)
            )
            / 23
        )
        model_error += abs(predicted - actual[queue, day])
        baseline_error += abs(mean - actual[queue, day])
    assert model_error <= 0.95 * baseline_error


def test_forecast_covers_one_week_per_destination_seen_in_training(spark, tmp_path):
    messages = [
        message("1"),
        message("2", queue="temp-queue://x"),
        message("3", queue="topic://new", enqueued_at=at(days=13)),
    ]
    forecast = collect_rows(
        traffic_forecast(spark, write_tables(tmp_path, messages=messages))
    )
    assert {(queue, day.day) for queue, day, _ in forecast} == {
        ("queue://orders", day) for day in range(24, 31)
    }
    assert all(0 <= predicted <= 1 for *_, predicted in forecast)


def test_bodies_cluster_by_structure_and_not_by_value(spark):
    formats = {
        "json": lambda n: f'{{"user":"name{n}","score":{n},"city":"a b","tags":["x"]'
        + (',"extra":1}' if n % 5 == 0 else "}"),
        "csv": lambda n: f"device-{n},volt,{n}.5",
        "xml": lambda n: f'<ping id="{n}"><host>h{n}</host></ping>',
    }
    untyped = [
        message(f"ID:{name}:{n}", render(n), f"queue://{name}")
        for name, render in formats.items()
        for n in range(20)
    ]
    # Typed messages are clustered only if their body is malformed, so the first one is deliberately truncated.
    typed = [
        message("ID:json:90", formats["json"](1)[:-1], "queue://json", jms_type="t"),
        message("ID:x:1", "{}", jms_type="t"),
    ]
    clusters = shape_clusters(
        frame(spark, untyped * 2 + typed + [message("ID:null:1", None)])
    )
    assert set(
        collect_rows(clusters, "top_queue", "top_producer", "messages", "broken")
    ) == {
        ("queue://json", "ID:json", 21, 1),
        ("queue://csv", "ID:csv", 20, 0),
        ("queue://xml", "ID:xml", 20, 0),
        ("queue://orders", "ID:null", 1, 0),
    }
