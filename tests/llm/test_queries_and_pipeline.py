"""Tests for all queries and pipeline stages on edge cases and empty tables, and the pipeline on injected bad rows."""

from __future__ import annotations

from collections import Counter
from unittest.mock import patch

import pytest

import corpus_pipeline
from queueframe.llm import queries
from queueframe.llm.corpus import read_corpus
from queueframe.storage.workspace import materialize
from tests.llm.texts import (
    document,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import SimulatedCrash, crash, collect_rows, collect_sorted_values

QUERIES = [
    queries.document_languages,
    queries.benchmark_contamination,
    queries.mixture_rates,
    queries.token_counts,
    queries.quality_verdicts,
    queries.personal_data_spans,
    queries.simhash_components,
    queries.quality_scores,
    queries.balanced_shards,
    queries.language_model_scores,
    queries.manifest_proofs,
]


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_complete_row_per_edge_case_row(spark, odd_corpus, query):
    result = query(spark, odd_corpus).toArrow()
    assert collect_rows(result, "doc_id") == Counter(
        (row[0],) for row in make_edge_case_documents()
    )
    columns_with_nulls = {
        name for name in result.column_names if result[name].null_count
    }
    assert columns_with_nulls <= {"doc_id", "component_id", "grown_shard"}


@pytest.mark.parametrize(
    "query", [*QUERIES, queries.phrase_collocations, corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_stages_do_not_modify_edge_case_rows_or_extra_columns(spark, odd_corpus):
    docs = with_clashing_columns(read_corpus(spark, odd_corpus))
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered = materialize(stage(spark, docs, odd_corpus))
        assert filtered.dtypes == docs.dtypes
        assert Counter() < collect_rows(filtered) < collect_rows(docs)
    assert collect_rows(
        final_stage(spark, docs, odd_corpus), "doc_id", "text"
    ) == collect_rows(docs, "doc_id", "text")


def test_pipeline_drops_bad_rows_rebalances_languages_and_resumes_after_crash(
    spark, tmp_path
):
    clean_rows = [
        document(n, prose(n, 200, lang), lang)
        for n, lang in enumerate(["aa", "aa", "aa", "bb"] * 100)
    ]
    benchmark_text = prose(900, 30, "bb")
    bad_rows = [
        document(1000, "1234 5678"),
        document(1001, prose(1, 200, "cc"), None),
        document(1002, clean_rows[3][1], "bb"),
        document(1003, clean_rows[7][1].upper() + "\n", "bb"),
        document(1004, f"{prose(901, 100, 'bb')} {benchmark_text}", "bb"),
    ]
    data_dir = write_corpus(
        tmp_path, documents=clean_rows + bad_rows, benchmark=[(1, benchmark_text)]
    )
    docs = read_corpus(spark, data_dir)
    for (_, stage), remaining_bad_ids in zip(
        corpus_pipeline.STAGES, ([1002, 1003, 1004], [1004], []), strict=False
    ):
        docs = materialize(stage(spark, docs, data_dir))
        assert collect_sorted_values(docs, "doc_id") == [
            *range(400),
            *remaining_bad_ids,
        ]
    output_dir = tmp_path / "out"
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, crash) for name, _ in stages]
    with patch.object(
        corpus_pipeline, "STAGES", stages[:3] + failing_stages[3:]
    ), pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    for pending_stages in (stages[3:], []):
        with patch.object(
            corpus_pipeline,
            "STAGES",
            failing_stages[: 5 - len(pending_stages)] + pending_stages,
        ):
            result = corpus_pipeline.run(spark, data_dir, str(output_dir))
    assert sorted(path.name for path in output_dir.glob("[a-z]*")) == [
        "decontamination",
        "sharding",
    ]
    assert len(list(output_dir.glob("sharding/shard=*"))) == 40
    lang_counts = collect_rows(result, "lang")
    assert max(collect_sorted_values(result, "doc_id")) < 400
    assert lang_counts["bb",] / lang_counts.total() == pytest.approx(
        1 / (1 + 3**0.7), abs=0.04
    )
    assert set(collect_sorted_values(result, "shard")) == set(range(40))
