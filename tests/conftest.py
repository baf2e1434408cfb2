"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from queueframe.plans.lookups import BROADCAST_SETTING
from queueframe.plans.running import LARGE_GROUP_SETTING
from queueframe.storage.store import MessageStore
from tests.odd_rows import make_edge_case_tables
from tests.support import start_session, write_tables


@pytest.fixture(scope="session")
def session() -> SparkSession:
    return start_session()


@pytest.fixture
def spark(session: SparkSession) -> SparkSession:
    """Return the shared session, resetting the JSON config that a previous test's job may have set."""
    session.conf.unset("spark.sql.variant.allowDuplicateKeys")
    return session


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> MessageStore:
    return MessageStore(spark, str(tmp_path / "store"))


@pytest.fixture
def folder(tmp_path: Path) -> str:
    """Return a working directory path for a job."""
    return str(tmp_path / "job")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def small_groups_count_as_large(spark: SparkSession) -> Iterator[None]:
    """Force groups of more than five rows to use the code path for groups too large for a single task."""
    spark.conf.set(LARGE_GROUP_SETTING, "5")
    yield
    spark.conf.unset(LARGE_GROUP_SETTING)


@pytest.fixture
def nothing_is_small(
    spark: SparkSession, small_groups_count_as_large: None
) -> Iterator[None]:
    """Lower the large-group threshold and disable broadcast joins, so hot keys in lookup joins are salted."""
    config_keys = BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold"
    for key in config_keys:
        spark.conf.set(key, "-1")
    yield
    for key in config_keys:
        spark.conf.unset(key)


@pytest.fixture
def not_adaptive(spark: SparkSession) -> Iterator[None]:
    """Disable adaptive query execution (AQE), so partitioning depends only on the job's own plan."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
