"""Tests for the FM-index and collocation mining against brute-force reference counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from queueframe.llm import collocations
from queueframe.llm.collocations import (
    CorpusIndex,
    count_phrases,
    index_corpus,
    mine_collocations,
    top_collocations,
)
from queueframe.llm.fm_index import BOUNDARY, FmIndex, BurrowsWheelerTransform
from queueframe.llm.queries import phrase_collocations
from queueframe.plain_sql import read_job_sql
from tests.llm.texts import (
    document,
    documents,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import frame, collect_rows, get_sample_data_dir


def reference_counts(rows, max_words=5) -> Counter:
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]",
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                phrases = (
                    tuple(words[i : i + size]) for i in range(len(words) - size + 1)
                )
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def reference_ranking(rows, min_count, covered_percent, per_language) -> Counter:
    counts = reference_counts(rows)
    ranking = Counter()
    for lang in {lang for lang, _ in counts}:
        lang_counts = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }
        n = sum(count for phrase, count in lang_counts.items() if len(phrase) == 1)
        candidates = {
            " ".join(phrase): phrase
            for phrase in lang_counts
            if len(phrase) > 1 and lang_counts[phrase] >= min_count
        }
        scored = []
        for text, phrase in candidates.items():
            covering_counts = [
                lang_counts[other]
                for other_text, other in candidates.items()
                if other_text != text and f" {text} " in f" {other_text} "
            ]
            if all(
                100 * count < covered_percent * lang_counts[phrase]
                for count in covering_counts
            ):
                splits = [
                    (k, lang_counts[phrase[:k]], lang_counts[phrase[k:]])
                    for k in range(1, len(phrase))
                ]
                min_split = min(
                    (1000 * lang_counts[phrase] * n // (left * right), k, left, right)
                    for k, left, right in splits
                )
                scored.append((text, lang_counts[phrase], n, *min_split))
        scored.sort(key=lambda row: (-row[3], -row[1], row[0].encode()))
        ranking.update(
            (lang, rank, *row) for rank, row in enumerate(scored[:per_language], 1)
        )
    return ranking


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 70_000]), max_size=60),
    st.lists(st.booleans(), min_size=1, max_size=7),
)
def test_fm_index_counts_all_phrases_for_any_extension_order(
    symbols, extend_left_flags
):
    text = [*symbols, BOUNDARY]
    original_index = FmIndex.of(np.array(text), len(extend_left_flags) + 1)
    index = FmIndex(
        *(
            BurrowsWheelerTransform.unpack(bwt.pack(), len(text))
            for bwt in (original_index.forward, original_index.backward)
        )
    )
    intervals = index.words()
    phrases = [(symbol,) for symbol in intervals.symbol]
    for size, extend_left in enumerate(extend_left_flags, 2):
        intervals = (
            index.extend_left(intervals)
            if extend_left
            else index.extend_right(intervals)
        )
        extensions = zip(intervals.parent, intervals.symbol, strict=True)
        phrases = [
            (symbol, *phrases[parent]) if extend_left else (*phrases[parent], symbol)
            for parent, symbol in extensions
        ]
        windows = (tuple(text[i : i + size]) for i in range(len(text)))
        expected = Counter(window for window in windows if BOUNDARY not in window)
        assert sorted(zip(phrases, intervals.size, strict=True)) == sorted(
            expected.items()
        )


def test_counts_are_exact_with_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *make_edge_case_documents(),
        *[document(50, "É É\tÉ é\x0bA a\x1ca\x85a. . a", "")] * 3,
    ]
    index = index_corpus(with_clashing_columns(documents(spark, rows)), max_words=3)
    counts = reference_counts(rows, max_words=3).items()
    expected = {
        (lang, " ".join(phrase), len(phrase), count): 1
        for (lang, phrase), count in counts
        if count >= 3
    }
    assert collect_rows(count_phrases(index, min_count=3)) == expected


@pytest.mark.parametrize("filter_bits", [1 << 28, 64])
def test_finds_phrases_occurring_once_per_shard_regardless_of_filter_saturation(
    spark, filter_bits
):
    rows = [document(n, f"w{n} in every text w{n}") for n in range(12)]
    index = index_corpus(documents(spark, rows), shard_bytes=1)
    assert index.shards.count() == 12
    phrases = ("in", "every", "text", "in every", "every text", "in every text")
    assert collect_rows(count_phrases(index, 12, filter_bits), "phrase", "count") == {
        (phrase, 12): 1 for phrase in phrases
    }


@pytest.mark.parametrize("covered_percent", [100, 60])
def test_ranking_matches_reference_with_ties_overlaps_and_covered_phrases(
    spark, covered_percent
):
    rng = random.Random(2)
    fragments = [
        "a",
        "B",
        "é",
        ",",
        "\n",
        "ha ha ha ha ha ha",
        "New York",
        "one two three four five six",
        "￮ x",
        "𝄞 y",
    ]
    langs = ["aa", "aa", None, "und", "bb"]
    rows = [
        document(
            n, " ".join(rng.choices(fragments, k=30)) + ". ￮ p. 𝄞 q", rng.choice(langs)
        )
        for n in range(80)
    ]
    collocations_df = mine_collocations(
        index_corpus(documents(spark, rows), shard_bytes=900), 6, covered_percent
    )
    columns = (
        "lang",
        "rank",
        "phrase",
        "count",
        "n",
        "score",
        "cut",
        "left_count",
        "right_count",
    )
    assert collect_rows(
        top_collocations(collocations_df, 90), *columns
    ) == reference_ranking(rows, 6, covered_percent, 90)


def test_ranking_matches_reference_when_skewed_word_and_language_are_salted(
    spark, nothing_is_small
):
    rows = [
        document(n, f"the w{n % 20} the. of w{n % 7}", "aa" if n % 9 else None)
        for n in range(120)
    ]
    collocations_df = mine_collocations(
        index_corpus(documents(spark, rows), max_words=3), 3
    )
    columns = (
        "lang",
        "rank",
        "phrase",
        "count",
        "n",
        "score",
        "cut",
        "left_count",
        "right_count",
    )
    assert (
        collect_rows(top_collocations(collocations_df), *columns)
        == reference_ranking(rows, 3, 100, 2000)
        != Counter()
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    count = 10**13 + 1
    left_count = 3 * 10**13 + 3
    right_count = 10**14 + 1
    n = 9 * 10**14 + 8
    counts = [
        ("aa", "x y", 2, count),
        ("aa", "x", 1, left_count),
        ("aa", "y", 1, right_count),
    ]
    counts_df = frame(
        spark, counts, "lang string, phrase string, n_words int, count bigint"
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    collocations_df = mine_collocations(
        CorpusIndex(None, frame(spark, [("aa", n)], "lang string, n bigint"), 2)
    )
    assert (
        collocations_df.first().score
        == 1000 * count * n // (left_count * right_count)
        == 2999
    )


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(read_job_sql(phrase_collocations)).to_arrow_table()
    actual = phrase_collocations(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert collect_rows(actual) == collect_rows(expected) != Counter()
