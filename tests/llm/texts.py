"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.llm.corpus import SCHEMAS
from queueframe.sources.tables import table_path
from tests.support import make_arrow_table, frame

SYLLABLES = {
    "aa": ("ka", "ki", "ku", "ta", "ti", "tu", "na", "ni", "ma", "mi"),
    "bb": ("bro", "dre", "glo", "ver", "sch", "wor", "pel", "zob", "fed", "holz"),
    "cc": ("жа", "ло", "ми", "ру", "ше", "ко", "ня", "вы", "дь", "юг"),
}

# Column names that the operators use for output or intermediate results.
CLASHING_COLUMNS = (
    "score margin lang_pred row text_hash n_tokens n_bytes n_words kept limits spans fingerprint component_id leads "
    "size shard slot place part key tie rate copies domain label seed position contaminated n_overlaps license origin "
    "cosine directory lines doc found learned count"
).split()


def prose(seed: int, words: int = 60, lang: str = "aa") -> str:
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(f"{lang}-{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, rows, SCHEMAS["documents"])


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return documents(
        spark, (document(doc_id, text) for doc_id, text in enumerate(texts))
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict mapping each doc_id to its column value, or to a tuple of values for multiple columns."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(f"my {name}") for name in CLASHING_COLUMNS})


def make_edge_case_documents() -> list[tuple]:
    """Return normal rows plus edge cases: nulls in every column, empty and very long texts, duplicate rows and IDs."""
    normal_rows = [
        document(doc_id, prose(doc_id, lang=lang), lang)
        for doc_id, lang in enumerate(["aa", "aa", "bb"] * 12)
    ]
    return [
        *normal_rows,
        *normal_rows[:2],
        normal_rows[0],
        document(3, prose(103)),
        document(None, prose(104)),
        document(None, prose(105)),
        document(None, None, None, None),
        document(40, None),
        document(41, ""),
        document(42, " \t\r\n\x0b\x0c"),
        document(43, "12 345 !?"),
        document(44, prose(106), None, None),
        document(45, prose(107, 350_000)),
        document(46, "x" * 300_000),
        document(47, "\x00 \U0001f600 İ ß e\u0301 \u00a0"),
        document(-(2**63), prose(108)),
        document(2**63 - 1, prose(109)),
    ]


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def tokenizer_file(name: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)
