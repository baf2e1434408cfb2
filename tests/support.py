"""Shared test helpers: Spark session setup, message builders, and result comparison with DuckDB."""

from __future__ import annotations

import os
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from queueframe.messages import MESSAGE_SCHEMA
from queueframe.session import build_session
from queueframe.sources.tables import SCHEMAS, table_path
from queueframe.storage.files import HadoopFileSystem

START_TIME = datetime(2024, 1, 11, tzinfo=UTC)


class SimulatedCrash(Exception):
    """A failure injected by a test."""


def crash(*_args: object, **_keywords: object) -> None:
    """Raise `SimulatedCrash`. Use as a stub for any step that should fail."""
    raise SimulatedCrash


def wait_until(condition: Callable[[], object], seconds: float = 60) -> None:
    """Poll until another thread makes `condition` true, failing on timeout."""
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline, "it did not happen in time"
        time.sleep(0.02)


def start_session() -> SparkSession:
    """Start a local Spark session, using a time zone far from UTC to expose time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("queueframe-tests", "local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as `sf0.01`."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def at(**offset: float) -> datetime:
    """Return a timestamp relative to `START_TIME`, such as `at(seconds=3)`."""
    return START_TIME + timedelta(**offset)


def message(
    message_id: str,
    content: str | None = "body",
    queue: str = "queue://orders",
    **columns: object,
) -> dict:
    """Build a message row, by default a text message enqueued on `orders` at `START_TIME`."""
    return {
        "message_id": message_id,
        "queue": queue,
        "content": content,
        "body_kind": "text",
        "enqueued_at": START_TIME,
    } | columns


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table typed by a Spark DDL schema. Rows are dicts, or tuples in schema order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    """Create a small DataFrame, using the message schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every table to `folder` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def remove_superseded(owner: object) -> None:
    """Delete the paths a store, job or ledger lists as superseded, simulating operator cleanup."""
    for path in owner.superseded():
        HadoopFileSystem(SparkSession.active(), path).discard(path)


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, with timestamps as UTC datetimes."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(
        zip(
            *(
                map(_to_hashable, table[name].to_pylist())
                for name in columns or table.column_names
            ),
            strict=True,
        )
    )


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect one column's values in sorted order, nulls first."""
    return sorted(
        (value for (value,) in collect_rows(df, column).elements()),
        key=lambda value: (value is not None, value),
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the query's column order, types and rows. Extra columns are ignored."""
    expected = run_sql(sql, data_dir)
    actual = df.toArrow()
    assert [
        name for name in actual.column_names if name in expected.column_names
    ] == expected.column_names
    for field in expected.schema:
        if not (pa.types.is_nested(field.type) or pa.types.is_timestamp(field.type)):
            assert actual.schema.field(field.name).type == field.type, field.name
    expected_rows = collect_rows(expected)
    actual_rows = collect_rows(actual, *expected.column_names)
    assert (
        list(expected_rows - actual_rows)[:3],
        list(actual_rows - expected_rows)[:3],
    ) == ([], []), "missing and unexpected rows"


@contextmanager
def crash_after_each_batch() -> Iterator[None]:
    """Make streams started in this context fail after processing a micro-batch, before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(
        writer: DataStreamWriter, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        def process_and_crash(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            raise SimulatedCrash

        return original_foreach_batch(writer, process_and_crash)

    with patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch):
        yield


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    # Compare NaN and -0.0 by repr, because NaN does not equal itself and -0.0 equals 0.0.
    return (
        repr(value)
        if isinstance(value, float) and repr(value) in ("nan", "-0.0")
        else value
    )
