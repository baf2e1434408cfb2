"""Shared helpers for the operators: corpus tables, the document key, and bounded sampling of labelled rows."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.sources.tables import table_path
from queueframe.storage.workspace import materialize, materialize_counted

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Ids may be null or duplicated, so results are keyed by both id and text hash.
DOC_KEY = ("doc_id", "text_hash")

# Broadcast join threshold for result rows, which hold only a few numbers each. Larger results use a shuffle join.
BROADCAST_ROWS = 1_000_000


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a full table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a row is in the fold held out from training. Rows with a null id are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold,
        F.lit(False),
    )


def key_columns() -> list[Column]:
    """Return the column expressions that make up `DOC_KEY`."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def with_struct_fields(
    rows: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add the named struct fields to `rows` as top-level columns, replacing any columns of the same name."""
    return rows.withColumns({name: struct[name] for name in names})


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, how: str, may_broadcast: bool = True
) -> DataFrame:
    """Join documents to `results`, which has one row per `DOC_KEY`. Its non-key columns replace any of the same name.

    With `may_broadcast`, results of at most `BROADCAST_ROWS` rows are broadcast to avoid shuffling the texts.
    """
    materialized, n_rows = materialize_counted(results)
    added_columns = [
        name
        for name in results.columns
        if name not in DOC_KEY and how in ("inner", "left")
    ]
    # Compute the hash in a separate column, so that queries that do not select `text` do not shuffle it.
    hash_column = f"text_hash_{uuid.uuid4().hex}"
    left = (
        docs.drop(*added_columns)
        .withColumn(hash_column, F.xxhash64("text"))
        .alias("doc")
    )
    right = (
        F.broadcast(materialized)
        if may_broadcast and n_rows <= BROADCAST_ROWS
        else materialized
    ).alias("found")
    joined = left.join(
        right,
        F.expr(f"doc.doc_id <=> found.doc_id AND doc.{hash_column} = found.text_hash"),
        how,
    )
    return joined.select("doc.*", *(f"found.{name}" for name in added_columns)).drop(
        hash_column
    )


def count_by_label(labelled: DataFrame, max_labels: int) -> dict[str, int]:
    """Return the row count per `label`, sorted by label. Raise `ValueError` if there are over `max_labels` labels."""
    label_counts = labelled.groupBy("label").count().limit(max_labels + 1).collect()
    if len(label_counts) > max_labels:
        raise ValueError(f"There are more than {max_labels} different labels")
    return dict(sorted(map(tuple, label_counts)))


def select_labelled_texts(rows: DataFrame, label_column: str) -> DataFrame:
    """Return `label` and `text` for rows with a non-null label."""
    return rows.select(
        F.col(label_column).cast("string").alias("label"), "text"
    ).filter(F.col("label").isNotNull())


def sample_per_label(
    labelled: DataFrame, label_counts: Mapping[str, int], rows_per_label: int
) -> DataFrame:
    """Take a stratified sample of up to about `rows_per_label` distinct texts per label, selected by text hash."""
    fractions = literal_map(
        {label: rows_per_label / count for label, count in label_counts.items()}
    )
    sampled = materialize(
        labelled.filter(
            deterministic_uniform(F.col("text")) < fractions[F.col("label")]
        ).distinct()
    )
    # A label is missing from the sample only if its rows are duplicates of a few texts, so include all of those.
    missing = label_counts.keys() - {
        row.label for row in sampled.select("label").distinct().collect()
    }
    return (
        sampled.union(labelled.filter(F.col("label").isin(sorted(missing))).distinct())
        if missing
        else sampled
    )


def deterministic_uniform(*columns: Column) -> Column:
    """Return a uniform value in [0, 1) that depends only on `columns`, so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("draw"), *columns), 11) / float(
        1 << 53
    )


def literal_map(mapping: Mapping[str, float]) -> Column:
    """Build a literal `map<string,double>` column from a small mapping."""
    return F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    ).cast("map<string,double>")


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows, evaluated entirely in the JVM."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
