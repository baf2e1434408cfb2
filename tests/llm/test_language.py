"""Tests for language identification with rank-order n-gram profiles."""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from queueframe.llm import language
from queueframe.llm.blocks import HASH_MULTIPLIER
from queueframe.llm.corpus import read_corpus
from queueframe.llm.language import identify_language, keep_identified, learn_profiles
from queueframe.llm.queries import document_languages
from tests.llm.texts import (
    SYLLABLES,
    collect_by_id,
    document,
    documents,
    make_numbered_documents,
    prose,
    with_clashing_columns,
)
from tests.support import collect_rows, get_sample_data_dir

LABELLED_DOCS = [
    document(doc_id, prose(doc_id, lang=lang), lang)
    for doc_id, lang in enumerate(["aa", "bb"] * 20 + ["aa"])
]


@pytest.fixture(scope="module")
def profiles(session):
    return learn_profiles(documents(session, LABELLED_DOCS))


def reference_ngrams(text: str, max_n: int = 4) -> Counter:
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[i : i + n]
        for word in padded_words
        for n in range(1, max_n + 1)
        for i in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


@pytest.mark.parametrize("characters_at_once", [1000, 7, 1])
def test_ngram_counts_match_padded_word_reference(monkeypatch, characters_at_once):
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", characters_at_once)
    texts = ["Banana, BANANA!", "", "a", "12", "Ça va?  ça\nva", prose(1, lang="cc")]
    text_ids, _, counts = language._count_grams(
        pa.array(texts), np.arange(len(texts)), 4
    )
    assert [sorted(counts[text_ids == n]) for n in range(len(texts))] == [
        sorted(reference_ngrams(t).values()) for t in texts
    ]


def reference_profile(text: str, size: int) -> list[str]:
    """Return the `size` most frequent n-grams, breaking ties by polynomial hash."""

    def hash_ngram(ngram):
        char_codes = (1 if char == " " else ord(char) + 1 for char in ngram)
        return reduce(
            lambda acc, code: (acc + code) * int(HASH_MULTIPLIER) % 2**64, char_codes, 0
        )

    counts = reference_ngrams(text)
    return sorted(counts, key=lambda ngram: (-counts[ngram], hash_ngram(ngram)))[:size]


def test_score_matches_reference_out_of_place_distance(spark, profiles):
    text = f"{prose(70, 40)} {prose(70, 10, 'bb')}"
    distances = {}
    doc_profile = reference_profile(text, 300)
    for lang in ("aa", "bb"):
        lang_profile = reference_profile(
            " ".join(row[1] for row in LABELLED_DOCS if row[2] == lang), 1000
        )
        lang_ranks = {ngram: rank for rank, ngram in enumerate(lang_profile)}
        distances[lang] = sum(
            abs(lang_ranks[g] - rank) if g in lang_ranks else 1000
            for rank, g in enumerate(doc_profile)
        )
    row = identify_language(make_numbered_documents(spark, [text]), profiles).first()
    assert row.lang_pred == min(distances, key=distances.get) == "aa"
    assert row.score == pytest.approx(1 - distances["aa"] / (1000 * len(doc_profile)))
    assert row.margin == pytest.approx(
        (distances["bb"] - distances["aa"]) / (1000 * len(doc_profile))
    )


def test_held_out_accuracy(spark):
    data_dir = get_sample_data_dir("sf0.01")
    held_out_df = (
        document_languages(spark, data_dir)
        .filter("held_out")
        .join(read_corpus(spark, data_dir), "doc_id")
    )
    assert held_out_df.count() > 200
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_most_frequent_language(
    spark, profiles
):
    actual = collect_by_id(
        identify_language(
            make_numbered_documents(spark, [None, "", "1 + 1", "語"]), profiles
        ),
        "lang_pred",
        "score",
    )
    assert actual == {0: ("und", 0), 1: ("und", 0), 2: ("und", 0), 3: ("aa", 0)}


def test_prediction_uses_full_text(spark, profiles):
    text = f"{prose(1, 3000)} {prose(1, 60_000, 'bb')}"
    assert collect_by_id(
        identify_language(make_numbered_documents(spark, [text]), profiles), "lang_pred"
    ) == {0: "bb"}


def test_filter_keeps_known_languages_and_preserves_columns(spark, profiles):
    texts = [prose(80), prose(81, lang="bb"), prose(82, lang="cc"), None, "42"]
    docs_df = with_clashing_columns(make_numbered_documents(spark, texts))
    assert collect_rows(keep_identified(docs_df, profiles)) == collect_rows(
        docs_df.filter("doc_id < 2")
    )


def test_empty_profiles_predict_undetermined_and_keep_texts_with_letters(spark):
    docs_df = documents(
        spark, [document(1, "some words", None), document(2, "1", None)]
    )
    empty_profiles = learn_profiles(docs_df)
    assert collect_by_id(identify_language(docs_df, empty_profiles), "lang_pred") == {
        1: "und",
        2: "und",
    }
    assert collect_by_id(keep_identified(docs_df, empty_profiles), "text") == {
        1: "some words"
    }


def test_learns_every_language_from_small_sample_of_duplicate_texts(spark):
    rows = [
        document(doc_id, prose(0, lang=lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 200)
    ]
    assert learn_profiles(
        documents(spark, rows), rows_per_language=2
    ).languages == list(SYLLABLES)
