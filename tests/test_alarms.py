"""Tests that alarms match a sequential reference implementation, regardless of arrival order or batching."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from queueframe import MessageStore
from queueframe.payloads.json_rows import parse_json_rows
from queueframe.streaming.alarms import CHANGE_SCHEMA, AlarmRule, TelemetryAlarms
from queueframe.streaming.telemetry import TELEMETRY
from tests.support import (
    at,
    crash,
    crash_after_each_batch,
    frame,
    message,
    remove_superseded,
    collect_rows,
    collect_sorted_values,
)


def make_telemetry_message(message_id, value, device="d", **offset):
    return message(
        message_id,
        f"{device},load,{value}",
        "topic://telemetry.north",
        sent_at=at(**offset),
    )


def ingest_and_run_alarms(store, folder, *messages):
    if messages:
        store.land(frame(store.spark, messages).coalesce(1))
    return TelemetryAlarms(store.stream(TELEMETRY), store, folder=folder).catch_up()


def reference_alarms(messages):
    alarms, open_alarms = [], {}
    unique_readings = {
        (row["sent_at"] or row["enqueued_at"], row["message_id"], row["content"])
        for row in messages
    }
    for event_time, message_id, content in sorted(unique_readings):
        device, _, raw_value = content.split(",")
        value = Decimal(raw_value)
        alarm = open_alarms.get(device)
        if alarm and value <= 60:
            open_alarms.pop(device)[3] = event_time
        elif alarm:
            alarm[4] = max(alarm[4], value)
        elif value >= 80:
            alarms.append(
                open_alarms.setdefault(
                    device, [message_id, device, event_time, None, value]
                )
            )
    return Counter(map(tuple, alarms))


def published(job):
    return parse_json_rows(job.store.messages(job.destination), CHANGE_SCHEMA)


def replay_alarm_changes(job):
    """Rebuild alarms by replaying the topic's changes in order, asserting each is consistent with prior state."""
    alarms = {}
    for *alarm, change, _ in sorted(
        collect_rows(published(job)).elements(), key=lambda row: row[-1]
    ):
        previous = alarms.pop(alarm[0], None)
        assert (previous is None) == (change == "new")
        assert (previous == tuple(alarm)) == (change == "withdrawn")
        if change != "withdrawn":
            alarms[alarm[0]] = tuple(alarm)
    return Counter(alarms.values())


def make_random_readings(seed):
    """Generate readings with ties, boundary values, null `sent_at` and duplicates.

    Includes a high-volume device and one that rarely drops to the closing threshold.
    """
    rng, rows = random.Random(seed), []
    for i in range(240):
        device = rng.choice(["busy", "busy", "busy", "Busy", "stuck", f"rare{i % 9}"])
        values = ["-3", "60", "60.01", "79.99", "80", "85.5", str(i)] + ["99"] * 40 * (
            device == "stuck"
        )
        row = make_telemetry_message(
            rng.choice("aBé𝄞￮") + str(i),
            rng.choice(values),
            device,
            hours=7 * rng.randrange(30),
        )
        rows.append(
            row | {"sent_at": None, "enqueued_at": row["sent_at"]}
            if i % 11 == 0
            else row
        )
    return rng.sample(rows + rows[:30], len(rows) + 30)


def test_alarms_match_reference_with_out_of_order_batches_and_crashes(store, folder):
    rows = make_random_readings(1)
    failures = [
        None,
        crash_after_each_batch(),
        patch.object(MessageStore, "send", crash),
        None,
        None,
    ]
    for start, end, failure in zip(
        (0, 120, 200, 255, 265), (120, 200, 255, 265, 270), failures, strict=True
    ):
        if failure:
            with failure, pytest.raises(
                StreamingQueryException, match="SimulatedCrash"
            ):
                ingest_and_run_alarms(store, folder, *rows[start:end])
        job = ingest_and_run_alarms(
            store, folder, *([] if failure else rows[start:end])
        )
        assert (
            collect_rows(job.alarms())
            == replay_alarm_changes(job)
            == reference_alarms(rows[:end])
        )


def test_compaction_between_crash_and_replay_preserves_alarms(store, folder):
    rows = make_random_readings(3)
    job = ingest_and_run_alarms(store, folder, *rows[:100])
    with patch.object(MessageStore, "send", crash), pytest.raises(
        StreamingQueryException, match="SimulatedCrash"
    ):
        ingest_and_run_alarms(store, folder, *rows[100:200])
    replaced_count, written_count = job.compact()
    assert replaced_count > written_count > 0
    remove_superseded(job)
    assert job.superseded() == []
    job = ingest_and_run_alarms(store, folder, *rows[50:])
    assert (
        collect_rows(job.alarms())
        == replay_alarm_changes(job)
        == reference_alarms(rows)
    )


def test_alarms_match_reference_for_skewed_device(
    store, folder, small_groups_count_as_large
):
    rows = make_random_readings(2)
    ingest_and_run_alarms(store, folder, *rows[:150])
    assert collect_rows(
        ingest_and_run_alarms(store, folder, *rows[150:]).alarms()
    ) == reference_alarms(rows)


def test_late_readings_move_alarm_start_and_split_alarm(store, folder):
    ingest_and_run_alarms(
        store,
        folder,
        make_telemetry_message("b", 80, days=2),
        make_telemetry_message("d", 95, days=4),
    )
    ingest_and_run_alarms(store, folder, make_telemetry_message("e", 10, days=5))
    ingest_and_run_alarms(store, folder, make_telemetry_message("a", 81, days=1))
    job = ingest_and_run_alarms(store, folder, make_telemetry_message("c", 60, days=3))
    assert set(
        collect_rows(
            published(job), "batch_id", "change", "message_id", "closed_at", "peak"
        )
    ) == {
        (0, "new", "b", None, 95),
        (1, "changed", "b", at(days=5), 95),
        (2, "withdrawn", "b", at(days=5), 95),
        (2, "new", "a", at(days=5), 95),
        (3, "changed", "a", at(days=3), 81),
        (3, "new", "d", at(days=5), 95),
    }


def test_history_lookup_is_limited_to_batch_devices_between_nearest_low_readings(
    store, folder
):
    history = [
        make_telemetry_message(
            f"{device}{day}-{hour}", value, device, days=day, hours=hour
        )
        for device in "de"
        for day in range(20)
        for hour, value in ((1, 90), (2, 50), (3, 90))
    ]
    ingest_and_run_alarms(store, folder, *history)
    lookups = []
    original_lookup = TelemetryAlarms._around

    def record_lookup(*args):
        readings_df = original_lookup(*args)
        lookups.append(
            (
                collect_sorted_values(readings_df, "message_id"),
                sum("/readings/" in path for path in readings_df.inputFiles()),
            )
        )
        return readings_df

    with patch.object(TelemetryAlarms, "_around", record_lookup):
        ingest_and_run_alarms(
            store,
            folder,
            make_telemetry_message("late", 10, days=4, hours=9),
            make_telemetry_message("new", 10, days=20),
        )
    assert lookups == [(["d19-2", "d19-3", "d4-2", "d4-3", "d5-1", "d5-2"], 3)]


def test_ignores_invalid_readings_and_other_metrics(store, folder):
    # These bodies are intentionally malformed.
    bodies = [
        None,
        "",
        ",load,90",
        "d,Load,90",
        "d,load, 90",
        "d,load,90.",
        "d,load,90.123",
        "d,load,90\n",
    ]
    bodies += ["d,load,9,0", "d,load,1234567890"]
    invalid_messages = [
        message(str(i), body, "topic://telemetry.north")
        for i, body in enumerate(bodies)
    ]
    job = ingest_and_run_alarms(
        store,
        folder,
        *invalid_messages,
        make_telemetry_message("bytes", 90) | {"body_kind": "bytes"},
        make_telemetry_message("real", 90, " d\n"),
    )
    assert collect_rows(job.alarms(), "message_id", "device") == {("real", " d\n"): 1}


def test_rule_requires_closing_threshold_below_opening_threshold():
    with pytest.raises(ValueError, match="close below"):
        AlarmRule(opens_at=60, closes_at=60)


def test_existing_job_folder_rejects_different_rule(store, folder):
    for equivalent_rule in (AlarmRule(), AlarmRule(opens_at=Decimal("80.00"))):
        TelemetryAlarms(
            store.stream(TELEMETRY), store, rule=equivalent_rule, folder=folder
        )
    for different_rule in (
        AlarmRule(metric="Load"),
        AlarmRule(opens_at=800),
        AlarmRule(closes_at=Decimal("60.5")),
    ):
        with pytest.raises(ValueError, match="another rule"):
            TelemetryAlarms(
                store.stream(TELEMETRY), store, rule=different_rule, folder=folder
            )
