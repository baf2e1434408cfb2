"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pytest

from queueframe import cli, topic
from tests.fake_broker import FakeBroker
from tests.support import frame, message, collect_sorted_values, write_tables


@pytest.fixture
def run(spark):
    """Yield a function that runs a CLI command using the test SparkSession."""
    with patch.object(cli, "build_session", lambda *_args: spark):
        yield lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def data(tmp_path):
    return write_tables(tmp_path / "data", messages=[message("1", "hello")])


def test_jobs_command_lists_job_descriptions(run, capsys):
    run("jobs")
    assert "Each queue's backlog at a point in time." in capsys.readouterr().out


def test_run_command_writes_job_output(spark, run, data, tmp_path):
    run("run", "queue_scan", data, "--out", tmp_path / "out")
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "out")), "content"
    ) == ["hello"]


def test_monitor_command_accepts_source_options(run, data, store, folder, caplog):
    run(
        "monitor",
        "--store",
        store.root,
        "--data",
        data,
        "--folder",
        folder,
        "-o",
        "mqSrcType=queue",
        "-o",
        "mqSrcName=orders",
    )
    assert "hello" in caplog.text
    assert Path(folder, "audit", "part=0").exists()


def test_relay_command_publishes_to_topic(run, data, store, folder):
    run(
        "relay",
        "--store",
        store.root,
        "--data",
        data,
        "--folder",
        folder,
        "--topic",
        "out",
        "-o",
        "queue=orders",
    )
    assert store.messages(topic("out")).count() == 1


def test_alarms_command_applies_threshold_rule(spark, run, store, folder, capsys):
    store.land(
        frame(
            spark,
            [
                message(body, body, "topic://ovens")
                for body in ("hot,heat,7.5", "warm,heat,7.49")
            ],
        )
    )
    rule_args = ("--metric", "heat", "--opens-at", "7.5", "--closes-at", "-1")
    run(
        "alarms",
        "--store",
        store.root,
        "--folder",
        folder,
        "--readings",
        "ovens",
        *rule_args,
    )
    assert collect_sorted_values(store.messages(topic("alarms")), "correlation_id") == [
        "hot"
    ]
    assert "7.50" in capsys.readouterr().out


def test_compact_command_prints_superseded_files(spark, run, store, capsys):
    for message_id in "12":
        store.land(frame(spark, [message(message_id)]))
    run("compact", "--store", store.root)
    assert capsys.readouterr().out.split() == store.superseded()
    assert (len(store.superseded()), len(store.messages().inputFiles())) == (2, 1)


def test_ingest_command_loads_provider_and_reads_password_from_env(
    run, store, tmp_path, monkeypatch
):
    broker = FakeBroker(tmp_path / "broker", [[message("1")]])
    monkeypatch.setattr("tests.fake_broker.PROVIDER", broker, raising=False)
    # Dummy password used only for this test.
    monkeypatch.setenv("BROKER_PASSWORD", "made-up")
    options = [
        f"-o{pair}"
        for pair in (
            "connection=fake",
            "queue=orders",
            "username=me",
            "password=env:BROKER_PASSWORD",
        )
    ]
    run(
        "ingest",
        "--store",
        store.root,
        "--provider",
        "fake=tests.fake_broker:PROVIDER",
        "--receivers",
        1,
        *options,
    )
    assert broker.calls()[0] == ["connect", None, "me", "made-up", None]
    assert store.messages().count() == 1


def test_receive_command_streams_live_queue_into_table(
    spark, run, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(
        "tests.fake_broker.PROVIDER",
        FakeBroker(tmp_path / "broker", [[message("1")]]),
        raising=False,
    )
    source_args = (
        "--provider",
        "fake=tests.fake_broker:PROVIDER",
        "-oconnection=fake",
        "-oqueue=orders",
        "--receivers",
        1,
    )
    run("receive", *source_args, "--folder", folder, "--until-idle")
    assert collect_sorted_values(
        spark.read.parquet(f"{folder}/delivered"), "messageId"
    ) == ["1"]


@pytest.mark.parametrize(
    ("option", "complaint"),
    [("queue", "KEY=VALUE"), ("mqSrcType=Queue", "exactly 'queue'")],
)
def test_invalid_option_exits_with_usage_error(run, store, capsys, option, complaint):
    with pytest.raises(SystemExit):
        run("monitor", "--store", store.root, "-o", option)
    assert complaint in capsys.readouterr().err
