"""Tests for the k-nearest-neighbour quality classifier."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from queueframe.llm import quality_classifier
from queueframe.llm.blocks import HASH_MULTIPLIER
from queueframe.llm.corpus import SCHEMAS, read_corpus
from queueframe.llm.quality_classifier import (
    embed,
    fit_neighbours,
    score_quality,
    predict_scores,
)
from queueframe.llm.queries import quality_scores
from tests.llm.texts import (
    collect_by_id,
    make_numbered_documents,
    prose,
    with_clashing_columns,
)
from tests.support import frame, get_sample_data_dir


def make_corrupted_text(seed: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return "!! ".join(prose(seed, 10).upper().split() * 6)


def labels(spark, rows):
    return frame(
        spark, [(doc_id, quality, 0) for doc_id, quality in rows], SCHEMAS["labels"]
    )


@pytest.fixture(scope="module")
def model(session):
    texts = [make_corrupted_text(n) if n % 4 == 0 else prose(n) for n in range(80)]
    return fit_neighbours(
        make_numbered_documents(session, texts),
        labels(session, [(n, int(n % 4 > 0)) for n in range(80)]),
    )


def test_batched_scores_match_brute_force_knn(model, monkeypatch):
    monkeypatch.setattr(quality_classifier, "_PRODUCTS_AT_ONCE", 200)
    texts = pa.array(
        [f"{prose(100 + n, 5 * n)} {make_corrupted_text(100 + n)}" for n in range(30)]
    )
    expected = []
    for vector in embed(model, texts):
        nearest = sorted(
            zip(model.vectors @ vector, model.labels, strict=True), reverse=True
        )[:25]
        similarities, neighbour_labels = np.array(nearest).T
        expected.append(np.average(neighbour_labels, weights=similarities**2))
    assert len(set(expected)) > 5
    assert predict_scores(model, texts, 25, 2) == pytest.approx(expected, abs=1e-5)


def plain_counts(text: str) -> np.ndarray:
    """Compute reference counts of word, word-shape, shape-bigram and repetition features, one word at a time."""
    counts = np.zeros(1536)
    seen = set()
    prev_word = None
    prev_shape = 0
    for word in text.split():
        shape = xxh64_intdigest(
            re.sub("[A-Z]+", "A", re.sub("[a-z]+", "a", word)).encode()
        )
        bigram = (prev_shape * int(HASH_MULTIPLIER) + shape) * int(
            HASH_MULTIPLIER
        ) % 2**64 >> 32
        repeat_kind = (
            3 if word == prev_word else (word in seen) + ((prev_word, word) in seen)
        )
        indices = (
            xxh64_intdigest(word.lower().encode()) % 1024,
            1024 + shape % 508,
            1024 + bigram % 508,
            1532 + repeat_kind,
        )
        np.add.at(counts, list(indices), 1)
        seen |= {word, (prev_word, word)}
        prev_word, prev_shape = word, shape
    return counts


def test_embeddings_match_reference_svd(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "BLOCK_ROWS", 7)
    train_texts = [f"{prose(n, n)} {make_corrupted_text(n)}" for n in range(30)]
    test_texts = [prose(40), make_corrupted_text(41), f"Ka {prose(42)}!"]
    model = fit_neighbours(
        make_numbered_documents(spark, train_texts),
        labels(spark, [(n, n % 2) for n in range(30)]),
        dimensions=4,
    )
    counts = np.array(list(map(plain_counts, train_texts + test_texts)))
    tfidf = np.sqrt(counts) * (
        1 + np.log(31 / (1 + np.count_nonzero(counts[:30], axis=0)))
    )
    features = np.hstack(
        [
            block / np.linalg.norm(block, axis=1)[:, None]
            for block in np.hsplit(tfidf, [1024, 1532])
        ]
    )
    expected = features @ np.linalg.svd(features[:30], full_matrices=False).Vh[:4].T
    expected /= np.linalg.norm(expected, axis=1)[:, None]
    actual = embed(model, pa.array(train_texts + test_texts))
    assert actual @ actual.T == pytest.approx(expected @ expected.T, abs=1e-3)


def test_held_out_accuracy_per_class(spark):
    data_dir = get_sample_data_dir("sf0.01")
    scored = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_corpus(spark, data_dir, "labels"), "doc_id")
    )
    accuracies = (
        scored.selectExpr("quality", "int(quality = predicted) AS right")
        .groupBy("quality")
        .avg("right")
        .collect()
    )
    assert len(accuracies) == 2
    assert all(accuracy >= 0.9 for _, accuracy in accuracies)


def test_empty_texts_get_prior_score_and_long_texts_are_not_truncated(spark, model):
    docs = with_clashing_columns(
        make_numbered_documents(
            spark,
            [
                None,
                "",
                prose(200),
                prose(201, 300) + " " + make_corrupted_text(1) * 8000,
            ],
        )
    )
    assert collect_by_id(score_quality(docs, model), "score") == pytest.approx(
        {0: 0.75, 1: 0.75, 2: 1, 3: 0}, abs=0.05
    )


def test_conflicting_labels_are_averaged_and_tied_neighbours_all_vote(spark):
    docs = make_numbered_documents(
        spark, ["same words", "same  words", "same\twords", None]
    )
    model = fit_neighbours(
        docs,
        labels(
            spark,
            [(0, 1), (0, 0), (1, 1), (2, 0), (2, None), (3, 1), (None, 1), (9, 1)],
        ),
    )
    assert sorted(model.labels) == [0, 0.5, 1]
    assert collect_by_id(
        score_quality(docs, model, neighbours=1), "score"
    ) == pytest.approx(dict.fromkeys(range(4), 0.5))


def test_training_sample_is_bounded_and_may_be_empty(spark):
    docs = make_numbered_documents(spark, map(prose, range(30)))
    assert (
        len(
            fit_neighbours(
                docs, labels(spark, [(n, 1) for n in range(30)]), examples=7
            ).vectors
        )
        == 7
    )
    assert set(
        collect_by_id(
            score_quality(docs, fit_neighbours(docs, labels(spark, []))), "score"
        ).values()
    ) == {0.5}
