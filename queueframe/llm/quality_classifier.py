"""Score text quality with weighted k-nearest neighbours (k-NN) in a latent semantic analysis (LSA) space.

Each text is a TF-IDF vector of words, word shapes such as `Aa,` or `A!!`, shape bigrams, and
indicators for repeated words and bigrams. The top singular vectors of a bounded labelled sample
span the latent space. The sample is broadcast, and texts are scored in batches using an exact,
brute-force search.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.llm.blocks import (
    BLOCK_ROWS,
    HASH_MULTIPLIER,
    hash_strings,
    map_text_blocks,
    lengths_to_offsets,
    split_words,
)

# Maximum number of training examples per model: 25 MB of vectors at 64 dimensions.
MAX_EXAMPLES = 100_000

_WORD_BUCKETS = 1024
_FORM_BUCKETS = 508
_REPEAT_MARKS = 4
_FIELD_OFFSETS = (0, _WORD_BUCKETS, _WORD_BUCKETS + _FORM_BUCKETS)
_NUM_TERMS = _WORD_BUCKETS + _FORM_BUCKETS + _REPEAT_MARKS
_PRODUCTS_AT_ONCE = 1 << 21
# Treat cosine similarities within this tolerance as ties to allow for floating-point error.
_TIE_TOLERANCE = 1e-6


class NeighbourModel(NamedTuple):
    """A k-NN model. `basis` projects term weights to the latent space; `vectors` holds the L2-normalised examples."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def fit_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    examples: int = 8000,
    dimensions: int = 64,
) -> NeighbourModel:
    """Fit a k-NN model on up to `examples` documents with labels in [0, 1], sampled by document ID hash.

    Rows with a null ID or label and texts with no words are ignored. Multiple labels for a text are averaged.
    """
    if not 0 < examples <= MAX_EXAMPLES:
        raise ValueError(f"examples must be from 1 to {MAX_EXAMPLES}")
    sampled_labels = (
        labels.where(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(examples)
    )
    fields = {"terms": pa.list_(pa.int16()), "counts": pa.list_(pa.int32())}
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .where(F.col("text").rlike(r"\S"))
        .select(
            F.xxhash64("text").alias("text_hash"),
            "label",
            map_text_blocks(_sparse_counts, fields).alias("sparse"),
        )
        .groupBy("text_hash")
        .agg(F.avg("label").alias("label"), F.first("sparse").alias("sparse"))
        .orderBy("text_hash")
        .limit(examples)
        .select("label", "sparse.*")
        .toArrow()
    )
    doc_frequencies = np.bincount(
        pc.list_flatten(sample["terms"]).to_numpy(), minlength=_NUM_TERMS
    )
    idf = (1 + np.log((1 + len(sample)) / (1 + doc_frequencies))).astype(np.float32)
    # The right singular vectors are the eigenvectors of the Gram matrix, whose size is independent of the sample size.
    gram_matrix = sum(
        (weights.T @ weights).astype(np.float64)
        for weights in _weight_blocks(sample, idf)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    basis = eigenvectors[:, eigenvalues > 1e-3][:, -dimensions:].astype(np.float32)
    vectors = np.vstack(
        [_l2_normalize(weights @ basis) for weights in _weight_blocks(sample, idf)]
    )
    train_labels = sample["label"].to_numpy()
    return NeighbourModel(
        idf,
        basis,
        vectors,
        train_labels,
        float(train_labels.mean()) if len(train_labels) else 0.5,
    )


def score_quality(
    docs: DataFrame,
    model: NeighbourModel,
    neighbours: int = 15,
    weight_exponent: int = 8,
) -> DataFrame:
    """Add or overwrite the `score` column with each document's predicted quality.

    The score is the mean label of the `neighbours` examples nearest to the full text, including ties, weighted by
    cosine similarity raised to `weight_exponent`. This lets a few close examples of a rare document type outweigh
    more distant neighbours. Texts with no similar example, such as null or empty ones, get the mean training label,
    or 0.5 if the model has no examples. Empty input produces an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {
            "score": predict_scores(
                NeighbourModel(*broadcast_model.value),
                texts,
                neighbours,
                weight_exponent,
            )
        }

    return docs.withColumn(
        "score", map_text_blocks(score_batch, {"score": pa.float64()}).score
    )


def embed(model: NeighbourModel, texts: pa.Array) -> np.ndarray:
    """Project texts to unit vectors in the latent space. Texts with no words map to the zero vector."""
    return _l2_normalize(_tfidf_weights(_term_counts(texts), model.idf) @ model.basis)


def predict_scores(
    model: NeighbourModel, texts: pa.Array, neighbours: int, weight_exponent: int
) -> np.ndarray:
    """Predict quality scores for a batch of texts."""
    scores = np.full(len(texts), model.prior)
    if not len(model.labels):
        return scores
    vectors = embed(model, texts)
    k = min(neighbours, len(model.labels))
    chunk_size = max(_PRODUCTS_AT_ONCE // len(model.labels), 1)
    for start in range(0, len(texts), chunk_size):
        similarities = vectors[start : start + chunk_size] @ model.vectors.T
        thresholds = np.maximum(
            np.partition(similarities, -k, axis=1)[:, -k] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        doc_idx, example_idx = np.nonzero(similarities >= thresholds[:, None])
        weights = (
            similarities[doc_idx, example_idx].astype(np.float64) ** weight_exponent
        )
        total_weight = np.bincount(doc_idx, weights, len(similarities))
        weighted_sum = np.bincount(
            doc_idx, weights * model.labels[example_idx], len(similarities)
        )
        np.divide(
            weighted_sum,
            total_weight,
            out=scores[start : start + chunk_size],
            where=total_weight > 0,
        )
    return scores.clip(0, 1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.float32(1e-12)
    )


def _tfidf_weights(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF, L2-normalising word, shape and repetition features separately so that words do not dominate."""
    return np.hstack(
        [
            _l2_normalize(field)
            for field in np.hsplit(np.sqrt(counts) * idf, _FIELD_OFFSETS[1:])
        ]
    )


def _weight_blocks(sample: pa.Table, idf: np.ndarray) -> Iterator[np.ndarray]:
    """Yield TF-IDF weights for sparse `terms` and `counts` in bounded batches. Always yields at least one batch."""
    for start in range(0, max(len(sample), 1), BLOCK_ROWS):
        batch = sample.slice(start, BLOCK_ROWS)
        counts = np.zeros((len(batch), _NUM_TERMS), np.float32)
        doc_idx = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["terms"]).to_numpy()
        )
        counts[doc_idx, pc.list_flatten(batch["terms"]).to_numpy()] = pc.list_flatten(
            batch["counts"]
        ).to_numpy()
        yield _tfidf_weights(counts, idf)


def _sparse_counts(texts: pa.Array) -> dict[str, pa.Array]:
    counts = _term_counts(texts)
    doc_idx, term_idx = np.nonzero(counts)
    offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
    return {
        "terms": pa.ListArray.from_arrays(offsets, term_idx.astype(np.int16)),
        "counts": pa.ListArray.from_arrays(
            offsets, counts[doc_idx, term_idx].astype(np.int32)
        ),
    }


def _term_counts(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    shapes = words.distinct
    for pattern, replacement in (
        (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
        (r"[\p{Lu}\p{Lt}]+", "A"),
        (r"\pN+", "0"),
    ):
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    shape_hashes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][words.ids]
    has_previous = words.owner == np.concatenate(([-1], words.owner[:-1]))
    shape_bigram_hashes = (
        np.where(has_previous, np.roll(shape_hashes, 1), np.uint64(0)) * HASH_MULTIPLIER
        + shape_hashes
    ) * HASH_MULTIPLIER >> np.uint64(32)

    doc_word_ids, _ = pd.factorize(words.owner << 32 | words.ids)
    previous_ids = np.where(has_previous, np.roll(doc_word_ids, 1) + 1, 0)
    word_seen = pd.Index(doc_word_ids).duplicated()
    bigram_seen = pd.Index(previous_ids << 32 | doc_word_ids).duplicated()
    repeat_types = np.where(
        previous_ids == doc_word_ids + 1, 3, word_seen.astype(np.int64) + bigram_seen
    )

    terms = (
        (hash_strings(pc.utf8_lower(words.distinct)) % _WORD_BUCKETS).astype(np.int64)[
            words.ids
        ],
        _FIELD_OFFSETS[1] + (shape_hashes % _FORM_BUCKETS).astype(np.int64),
        _FIELD_OFFSETS[1] + (shape_bigram_hashes % _FORM_BUCKETS).astype(np.int64),
        _FIELD_OFFSETS[2] + repeat_types,
    )
    flat_idx = np.concatenate(
        [words.owner * _NUM_TERMS + term_idx for term_idx in terms]
    )
    return (
        np.bincount(flat_idx, minlength=len(texts) * _NUM_TERMS)
        .reshape(-1, _NUM_TERMS)
        .astype(np.float32)
    )
