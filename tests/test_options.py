"""Tests for option parsing and destination naming."""

from __future__ import annotations

from fnmatch import fnmatchcase

import pytest

from queueframe.destinations import (
    ALL_QUEUES,
    folder_name_column,
    folder_name,
    queue,
    topic,
)
from queueframe.options import SourceOptions, sink_destination
from tests.support import frame, collect_rows

EDGE_CASE_DESTINATIONS = [
    "queue://a",
    "queue://A",
    "queue://a/b=c%20 {d}*",
    "topic:// ",
    "topic://é🛰",
    "queue://" + "x" * 300,
]


def test_batch_defaults():
    assert SourceOptions.for_batch({"queue": "q"}) == SourceOptions(
        queue("q"), acknowledge=False, idle_ms=3000
    )


def test_stream_defaults():
    options = {"mqSrcType": "topic", "mqSrcName": "t"}
    assert SourceOptions.for_stream(options) == SourceOptions(
        topic("t"), acknowledge=False, idle_ms=1000
    )
    assert SourceOptions.for_broker(options).idle_ms == 3000


def test_parses_case_insensitive_keys_and_string_values():
    parsed = SourceOptions.for_stream(
        {"QUEUE": "Q", "Acknowledge": "TRUE", "readinterval": "20", "clientid": "c"}
    )
    assert parsed == SourceOptions(
        queue("Q"), acknowledge=True, client_id="c", idle_ms=20
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"mqSrcName": "q"},
        {"mqSrcType": "Queue", "mqSrcName": "q"},
        {"mqSrcType": "queue"},
        {"mqSrcType": "queue", "mqSrcName": "q", "queue": "other"},
        {"queue": "q", "topic": "t"},
        {"queue": "q", "acknowledge": "yes"},
        {"queue": "q", "readInterval": "-1"},
    ],
)
def test_rejects_invalid_stream_options(options):
    with pytest.raises(ValueError):
        SourceOptions.for_stream(options)


@pytest.mark.parametrize("options", [{}, {"queue": ""}, {"topic": "t"}])
def test_batch_read_requires_queue(options):
    with pytest.raises(ValueError, match="'queue' is required"):
        SourceOptions.for_batch(options)


def test_sink_prefers_topic_over_queue_and_warns_on_default(caplog):
    assert sink_destination({"topic": "t", "queue": "q"}) == topic("t")
    assert sink_destination({"topic": "", "queue": "q"}) == queue("q")
    assert not caplog.records
    assert sink_destination({}) == topic("sample_topic")
    assert "sample_topic" in caplog.text


def test_folder_names_are_unique_and_match_in_python_and_spark(spark):
    destinations_df = frame(
        spark, [(name,) for name in EDGE_CASE_DESTINATIONS], "queue string"
    )
    spark_folders = dict(
        collect_rows(
            destinations_df.select("queue", folder_name_column().alias("folder"))
        ).keys()
    )
    assert spark_folders == {name: folder_name(name) for name in EDGE_CASE_DESTINATIONS}
    assert len({name.lower() for name in spark_folders.values()}) == len(
        EDGE_CASE_DESTINATIONS
    )


def test_wildcard_patterns_match_destination_folders():
    assert fnmatchcase(folder_name("queue://é/x"), ALL_QUEUES.folder_pattern)
    assert not fnmatchcase(folder_name("topic://x"), ALL_QUEUES.folder_pattern)
    assert fnmatchcase(folder_name("topic://a.b"), topic("a.>").folder_pattern)
    assert not topic("a>").is_wildcard
