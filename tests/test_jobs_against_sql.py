"""Tests that catalog jobs match the output of their reference SQL, where available."""

from __future__ import annotations

import pytest

from queueframe.catalog import jobs
from queueframe.plain_sql import has_sql, read_job_sql
from tests.support import assert_matches_sql, get_sample_data_dir, write_tables

JOBS = jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_sql(job)]
JOBS_WITH_RUNNING_AGGREGATES = [
    "account_history",
    "archive_replay",
    "conversation_resequence",
    "late_message_split",
    "producer_sequence_audit",
    "reconnect_backlog",
    "resend_filter",
    "sink_replay_guard",
]
JOBS_WITH_LOOKUPS = [
    "content_router",
    "message_lineage",
    "order_enrich_publish",
    "reconnect_backlog",
    "subscriber_lag",
    "topic_ack_resume",
    "topic_ephemeral_stream",
]


@pytest.fixture(scope="module")
def no_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def check(spark, job_name, data_dir):
    assert_matches_sql(
        JOBS[job_name](spark, data_dir), read_job_sql(JOBS[job_name]), data_dir
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, name):
    check(spark, name, get_sample_data_dir("sf0.001"))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, name, odd_data):
    check(spark, name, odd_data)


@pytest.mark.parametrize("name", JOBS_WITH_RUNNING_AGGREGATES)
def test_matches_sql_with_groups_too_large_for_one_task(
    spark, name, odd_data, small_groups_count_as_large
):
    check(spark, name, odd_data)


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_matches_sql_with_lookup_tables_too_large_to_broadcast(
    spark, name, odd_data, nothing_is_small
):
    check(spark, name, odd_data)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, name, no_data):
    assert JOBS[name](spark, no_data).isEmpty()
