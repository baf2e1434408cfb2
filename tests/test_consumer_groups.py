"""Tests that a consumer group processes each message exactly once, regardless of which reader fails or when."""

from __future__ import annotations

import shutil
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from queueframe import ConsumerGroup, MessageStore
from queueframe.storage.workspace import run_in_background
from tests.support import (
    SimulatedCrash,
    crash,
    frame,
    message,
    collect_rows,
    collect_sorted_values,
)

ORDERS_OPTIONS = {"queue": "orders"}
MESSAGE_IDS = [f"{number:03}" for number in range(120)]


@pytest.fixture
def clock():
    return SimpleNamespace(now=1e9)


@pytest.fixture
def group(spark, store, folder, clock):
    store.land(
        frame(
            spark,
            [
                *map(message, MESSAGE_IDS + MESSAGE_IDS[:9]),
                message("blob", None, body_kind="bytes"),
            ],
        )
    )
    return ConsumerGroup(
        store,
        ORDERS_OPTIONS,
        folder,
        lease_seconds=60,
        poll_seconds=0.05,
        clock=lambda: clock.now,
    )


def assign_to_readers(group, *readers):
    for reader in readers:
        group.join(reader)
    assert group.deal()


def assert_processed_exactly_once(group, expected_ids=MESSAGE_IDS):
    assert (
        collect_sorted_values(group.outputs("messageId string"), "messageId")
        == expected_ids
    )
    assert collect_sorted_values(group.store.acks(), "message_id") == expected_ids
    assert collect_sorted_values(group.quarantine.read(), "message_id") == ["blob"]


def get_reader_assignments(group):
    return set(collect_rows(group.outputs("messageId string"), "deal", "reader"))


def test_lease_expiry_reassigns_messages_and_rejects_late_commit(group, clock):
    assign_to_readers(group, 1, 2, 3, 4)
    claim = group.take(1)
    assert not group.deal()
    clock.now += 61
    group.drain_together([2, 3, 4])
    assert not group.finish(claim, group.envelopes(claim))
    assert_processed_exactly_once(group)
    assert get_reader_assignments(group) == {
        (generation, reader) for generation in (0, 1) for reader in (2, 3, 4)
    }


@pytest.mark.parametrize("comes_back", [False, True])
def test_committed_output_is_acked_without_reprocessing_after_crash(
    group, clock, comes_back
):
    assign_to_readers(group, 1, 2)
    claim = group.take(2)
    with patch.object(MessageStore, "acknowledge", crash), pytest.raises(
        SimulatedCrash
    ):
        group.finish(claim, group.envelopes(claim))
    clock.now += 0 if comes_back else 61
    group.drain_together([1, 2] if comes_back else [1])
    assert_processed_exactly_once(group)
    assert get_reader_assignments(group) == {(0, 1), (0, 2)}


def test_reader_leaves_group_immediately_without_ack_on_handler_failure(group):
    assign_to_readers(group, 1, 2)
    with pytest.raises(SimulatedCrash):
        group.drain(1, crash)
    assert (group.members(), group.store.acks().count()) == ([2], 0)
    group.drain(2)
    assert_processed_exactly_once(group)


def test_joining_reader_is_assigned_only_new_messages(spark, group):
    group.drain(1)
    for folder in group.superseded():
        shutil.rmtree(folder)
    new_ids = [f"later {number}" for number in range(10, 50)]
    group.store.land(frame(spark, map(message, new_ids + MESSAGE_IDS[:5])))
    group.drain_together([1, 5])
    assert_processed_exactly_once(group, MESSAGE_IDS + new_ids)
    assert {
        reader for generation, reader in get_reader_assignments(group) if generation > 0
    } == {1, 5}


def test_readers_in_separate_applications_wait_for_wall_clock_lease_expiry(
    spark, group
):
    failed_app, *active_apps = (
        ConsumerGroup(
            MessageStore(spark, group.store.root), ORDERS_OPTIONS, group.folder, 2
        )
        for _ in range(3)
    )
    assign_to_readers(failed_app, 0, 1, 2)
    futures = [
        run_in_background(lambda app=app, reader=reader: app.drain(reader))
        for reader, app in enumerate(active_apps, 1)
    ]
    for future in futures:
        future.result(timeout=120)
    assert_processed_exactly_once(group)
    assert {reader for _, reader in get_reader_assignments(group)} <= {1, 2}
