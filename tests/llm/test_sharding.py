"""Tests for contiguous shards balanced by byte size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from queueframe.llm.queries import balanced_shards
from queueframe.llm.sharding import RANGE_BYTES, assign_shards, write_shards
from queueframe.plain_sql import read_job_sql
from queueframe.sources.tables import table_path
from tests.llm.texts import (
    collect_by_id,
    document,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_rows, get_sample_data_dir


@pytest.fixture(autouse=True)
def several_partitions(spark: SparkSession) -> Iterator[None]:
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def assert_shards_match_sql(spark: SparkSession, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(read_job_sql(balanced_shards)).to_arrow_table()
    assert collect_rows(balanced_shards(spark, data_dir)) == collect_rows(expected)


def test_shards_match_sql_on_sample_data(spark):
    assert_shards_match_sql(spark, get_sample_data_dir("sf0.001"))


def test_shards_match_sql_on_edge_case_rows(spark, tmp_path):
    rows = [row for row in make_edge_case_documents() if len(row[1] or "") < 1000]
    assert_shards_match_sql(
        spark, write_corpus(tmp_path, documents=[*rows, document(20, prose(1, 1000))])
    )


def test_shards_are_contiguous_balanced_and_gapless_when_most_rows_are_identical(spark):
    rows = [document(n, prose(n, n % 50)) for n in range(300)] + [
        document(150, "copy " * 20)
    ] * 600
    sharded = (
        assign_shards(with_clashing_columns(documents(spark, rows)), 12)
        .orderBy("shard", "slot")
        .collect()
    )
    assert [row.doc_id for row in sharded] == sorted(row[0] for row in rows)
    assert {row.place for row in sharded} == {"my place"}
    total_bytes = sum(row.size for row in sharded)
    max_row_bytes = max(row.size for row in sharded)
    for shard in range(12):
        shard_rows = [row for row in sharded if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - total_bytes / 12) <= max_row_bytes
        )


@pytest.mark.parametrize("range_bytes", [RANGE_BYTES, 2000, 1])
def test_shard_assignments_match_sequential_reference(spark, range_bytes):
    texts = [prose(n, n * n % 97, "cc") for n in range(300)]
    sizes = [len(text.encode()) + 16 for text in texts]
    expected = {}
    rows_per_shard = Counter()
    offset = 0
    for doc_id, size in enumerate(sizes):
        shard = (2 * offset + size) * 7 // (2 * sum(sizes))
        expected[doc_id] = (shard, rows_per_shard[shard])
        rows_per_shard[shard] += 1
        offset += size
    assert (
        collect_by_id(
            assign_shards(
                make_numbered_documents(spark, texts), 7, range_bytes=range_bytes
            ),
            "shard",
            "slot",
        )
        == expected
    )


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded = assign_shards(make_numbered_documents(spark, map(prose, range(40))), 4)
    write_shards(sharded, str(tmp_path / "shards"))
    columns = ("doc_id", "text", "shard", "slot")
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "shards")), *columns
    ) == collect_rows(sharded, *columns)
    assert Counter(path.name for path in (tmp_path / "shards").glob("shard=*")) == {
        f"shard={n}": 1 for n in range(4)
    }


def test_large_shard_is_split_into_size_limited_files_in_slot_order(spark, tmp_path):
    rows = [document(n, "x" * 84) for n in range(40)] + [document(20, "x" * 84)] * 20
    write_shards(
        assign_shards(documents(spark, rows), 2, range_bytes=1000),
        str(tmp_path / "shards"),
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [pq.ParquetFile(path).read()["slot"].to_pylist() for path in files]
        assert slots == [list(range(start, start + 10)) for start in (0, 10, 20)]


def test_reads_text_from_original_input_files(spark):
    docs = spark.read.parquet(table_path(get_sample_data_dir("sf0.001"), "documents"))
    assert set(docs.inputFiles()) <= set(assign_shards(docs, 4).inputFiles())


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="shards must be"):
        assign_shards(make_numbered_documents(spark, []), 0)
