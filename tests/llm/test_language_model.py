"""Tests for the GRU language model: scoring against a token-by-token reference, gradients and training."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from queueframe.llm import gru
from queueframe.llm.gru import END, Network
from queueframe.llm.language_model import (
    TrainingConfig,
    load_language_model,
    save_language_model,
    score_texts,
    train_language_model,
)
from queueframe.llm.queries import language_model_scores
from queueframe.storage.workspace import scratch_scope
from tests.llm.texts import (
    collect_by_id,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)
from tests.support import get_sample_data_dir

SMALL_TRAINING_CONFIG = TrainingConfig(
    own_symbols=20, shared_symbols=5, classes=4, width=6, rounds=2, broadcast_words=30
)


def tokens(text: str | None) -> list[str | None]:
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
        ),
        None,
    ]


def reference_log_likelihood(network: Network, symbols) -> float:
    weights = network.weights(network.parameters.astype(float))
    state = np.zeros(network.width)
    prev_symbol = END
    total = 0.0
    for symbol in symbols:
        input_proj = (
            weights.embedding[prev_symbol] @ weights.input_gates
            + weights.gate_bias[:, 0]
        )
        state_proj = state @ weights.state_gates
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id = np.searchsorted(network.class_starts, symbol, side="right") - 1
        start, end = network.class_starts[class_id : class_id + 2]
        for matrix, target in (
            (weights.classes, class_id),
            (weights.symbols[start:end], symbol - start),
        ):
            exp_logits = np.exp(matrix @ np.append(state, 1))
            total += math.log(exp_logits[target] / exp_logits.sum())
        prev_symbol = symbol
    return total


def make_random_network() -> Network:
    network = Network.untrained(
        np.array([90, 30, 9, 5, 3, 2, 1]), classes=3, width=3, seed=1
    )
    return replace(
        network,
        parameters=np.random.default_rng(2).normal(0, 0.8, len(network.parameters)),
    )


@pytest.mark.parametrize("window_symbols", [1, 7, 1000])
def test_hidden_state_persists_across_windows_and_resets_between_texts(
    monkeypatch, window_symbols
):
    monkeypatch.setattr(gru, "_SYMBOLS_SCORED_AT_ONCE", window_symbols)
    network = make_random_network()
    rng = random.Random(3)
    texts = [
        [*rng.choices(range(1, 7), k=length), END] for length in (5, 0, 90, 5, 1, 33)
    ]
    actual = network.log_likelihoods(
        np.concatenate(texts), np.array(list(map(len, texts)))
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, text) for text in texts], rel=1e-9
    )


def test_gradient_matches_finite_differences():
    network = make_random_network()
    texts = [[3, 1, END], [6, 2, END], [5, 5, 4, END]]
    inputs = np.array([[END, 3, 1, END, 6, 2], [END, 5, 5, 4, END, END]]).T
    targets = np.array([[3, 1, END, 6, 2, END], [5, 5, 4, END, -1, -1]]).T
    gradient, _ = network.gradient(inputs, targets, np.ones((2, 3)))

    def compute_loss(delta):
        return -sum(
            reference_log_likelihood(
                replace(network, parameters=network.parameters + delta), t
            )
            for t in texts
        )

    expected = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "training",
    [
        SMALL_TRAINING_CONFIG,
        replace(
            SMALL_TRAINING_CONFIG, broadcast_words=10_000, longest_broadcast_word=4
        ),
    ],
)
def test_scores_match_reference_model_with_shared_symbols(spark, training):
    train_texts = [prose(seed, 80) for seed in range(12)] + [
        None,
        "",
        "KA ka\x0bÉ",
        "x" * 100,
    ]
    texts = [*train_texts, prose(50, 900), prose(51, lang="cc"), "é"]
    model = train_language_model(make_numbered_documents(spark, train_texts), training)
    counts = Counter(sum(map(tokens, train_texts), []))
    short_words = [
        word
        for word in counts
        if word and len(word.encode()) <= training.longest_broadcast_word
    ]
    vocab = [
        None,
        *sorted(short_words, key=lambda word: (-counts[word], word.encode()))[:20],
    ]

    def get_symbol(word):
        return (
            vocab.index(word)
            if word in vocab
            else 21 + xxh64_intdigest(word.encode()[-2:]) % 5
        )

    symbol_counts = Counter(range(21, 26))
    for word, count in counts.items():
        symbol_counts[get_symbol(word)] += count + 1

    def compute_score(words):
        emission_log_prob = sum(
            math.log10((counts[word] + 1) / symbol_counts[get_symbol(word)])
            for word in words
        )
        return (
            reference_log_likelihood(model.network, map(get_symbol, words))
            / math.log(10)
            + emission_log_prob
        )

    docs_df = with_clashing_columns(make_numbered_documents(spark, texts)).withColumns(
        {"number": F.lit(1), "rare_words": F.lit(2)}
    )
    expected = {
        n: (pytest.approx(compute_score(tokens(text)), rel=1e-5), "my row", 1)
        for n, text in enumerate(texts)
    }
    assert (
        collect_by_id(score_texts(docs_df, model), "score", "row", "number") == expected
    )


def test_query_counts_and_base_scores_match_reference_on_edge_case_rows(
    spark, odd_corpus
):
    rows = [
        (row[0], row[0] is not None and crc32(str(row[0]).encode()) % 7 == 2, row[1])
        for row in make_edge_case_documents()
    ]
    counts = Counter(
        token for _, held_out, text in rows if not held_out for token in tokens(text)
    )
    expected = []
    for doc_id, held_out, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(token_counts),
                len(token_counts) - token_counts.count(0),
                counts.total(),
                base_score,
            )
        )
    actual = language_model_scores(spark, odd_corpus).collect()
    for results in (actual, expected):
        results.sort(key=lambda row: (str(row[0]), row[5]))
    assert [row[:6] for row in actual] == [
        (*row[:5], pytest.approx(row[5], rel=1e-9)) for row in expected
    ]
    assert all(-math.inf < row.score < 0 for row in actual)


def test_learns_long_range_dependency(spark):
    def make_sentence(opening, closing):
        return f"open{opening} and so on and close{closing}"

    config = replace(SMALL_TRAINING_CONFIG, width=12, window=8, rounds=2, epochs=2)
    model = train_language_model(
        make_numbered_documents(
            spark, [make_sentence(n % 2, n % 2) for n in range(4000)]
        ),
        config,
    )
    scores = collect_by_id(
        score_texts(
            make_numbered_documents(
                spark, [make_sentence(0, 0), make_sentence(1, 1), make_sentence(0, 1)]
            ),
            model,
        ),
        "score",
    )
    assert min(scores[0], scores[1]) > scores[2] + 1


def test_outperforms_unigram_baseline_on_held_out_texts(spark):
    held_out_df = language_model_scores(spark, get_sample_data_dir("sf0.01")).filter(
        "held_out"
    )
    gain, n_tokens = held_out_df.agg(
        F.sum(F.col("score") - F.col("base_score")), F.sum("n_tokens")
    ).first()
    assert gain / n_tokens > 0.2


def test_model_trained_on_empty_table_has_no_known_tokens(spark):
    scored_df = score_texts(
        make_numbered_documents(spark, [None, "a b"]),
        train_language_model(make_numbered_documents(spark, []), SMALL_TRAINING_CONFIG),
    )
    actual = collect_by_id(scored_df, "n_tokens", "n_known", "base_score", "perplexity")
    assert actual == {0: (1, 0, 0, pytest.approx(6)), 1: (3, 0, 0, pytest.approx(6))}


def test_frequent_word_outside_lexicon_is_salted_and_counted_once_per_occurrence(
    spark, nothing_is_small
):
    long_word = "x" * 100
    model = train_language_model(
        make_numbered_documents(spark, [f"{long_word} a {long_word}"]),
        replace(SMALL_TRAINING_CONFIG, epochs=0),
    )
    scored_df = score_texts(
        make_numbered_documents(
            spark, [f"{long_word} unseen " * (n % 4) for n in range(40)]
        ),
        model,
    )
    end_log_prob = math.log10(2 / 8)
    pair_log_prob = math.log10(3 / 8 * 1 / 8)
    expected = {
        n: (n % 4 + 1, pytest.approx(n % 4 * pair_log_prob + end_log_prob))
        for n in range(40)
    }
    assert collect_by_id(scored_df, "n_known", "base_score") == expected


@pytest.mark.parametrize(
    "known", [[], [prose(1, 300), "É \x00 𝄞 " * 50]], ids=["empty", "trained"]
)
def test_saved_model_gives_same_scores_after_scratch_cleanup(spark, folder, known):
    docs_df = make_numbered_documents(spark, [None, prose(1, 200), prose(2), "𝄞 \x00"])
    with scratch_scope():
        model = train_language_model(
            make_numbered_documents(spark, known), SMALL_TRAINING_CONFIG
        )
        expected = collect_by_id(score_texts(docs_df, model), "score")
        save_language_model(model, folder)
    assert collect_by_id(
        score_texts(docs_df, load_language_model(spark, folder)), "score"
    ) == pytest.approx(expected, rel=1e-12)
