"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams. Each text is assigned the language with the smallest
out-of-place distance: the sum of n-gram rank differences between the text and language profiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queueframe.llm.blocks import (
    BLOCK_ROWS,
    HASH_MULTIPLIER,
    block_bounds,
    code_points,
    map_text_blocks,
    lengths_to_offsets,
    sanitized_text,
    to_python_strings,
)
from queueframe.llm.corpus import (
    with_struct_fields,
    count_by_label,
    select_labelled_texts,
    sample_per_label,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_FIELDS = {"lang_pred": pa.string(), "score": pa.float64(), "margin": pa.float64()}
# Keep blocks small so sorts fit in the CPU cache.
_BLOCK_BYTES = 1 << 17
_CHARACTERS_AT_ONCE = 1 << 18
# The text's index within its block and the n-gram hash are packed into one 64-bit sort key.
_OWNER_BITS = np.uint64(BLOCK_ROWS.bit_length())
_GRAM_BITS = np.uint64(64) - _OWNER_BITS


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles as parallel arrays sorted by n-gram: `grams[i]` has rank `ranks[i]` in `languages[language[i]]`."""

    languages: list[str]
    grams: np.ndarray
    language: np.ndarray
    ranks: np.ndarray
    size: int
    longest_gram: int


def learn_profiles(
    labelled_df: DataFrame,
    label_column: str = "lang",
    size: int = 1000,
    longest_gram: int = 4,
    rows_per_language: int = 5000,
) -> LanguageProfiles:
    """Rank the `size` most frequent n-grams of each language in a sample of about `rows_per_language` texts.

    Rows with no label or no letters contribute no n-grams. Languages are ordered by descending frequency.
    """
    texts = select_labelled_texts(labelled_df, label_column)
    label_counts = count_by_label(texts, MAX_LANGUAGES)

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bounds in block_bounds(batch["text"]):
                labels = batch["label"][bounds].dictionary_encode()
                label_ids, grams, counts = _count_grams(
                    batch["text"][bounds], labels.indices.to_numpy(), longest_gram
                )
                yield pa.record_batch(
                    {
                        "label": labels.dictionary.take(label_ids),
                        "gram": grams,
                        "n": counts,
                    }
                )

    frequency_window = Window.partitionBy("label").orderBy(F.desc("n"), "gram")
    ranked_grams = (
        sample_per_label(texts, label_counts, rows_per_language)
        .select("label", sanitized_text().alias("text"))
        .mapInArrow(count_grams, "label string, gram bigint, n bigint")
        .groupBy("label", "gram")
        .agg(F.sum("n").alias("n"))
        .select("label", "gram", F.row_number().over(frequency_window).alias("place"))
        .filter(F.col("place") <= size)
        .collect()
    )
    languages = sorted(
        {row.label for row in ranked_grams},
        key=lambda label: (-label_counts[label], label),
    )
    label_to_index = {label: index for index, label in enumerate(languages)}
    entries = sorted(
        (row.gram, label_to_index[row.label], row.place - 1) for row in ranked_grams
    )
    return LanguageProfiles(
        languages,
        *np.array(entries, np.int64).reshape(-1, 3).T.copy(),
        size,
        longest_gram,
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_profile_size: int = 300
) -> DataFrame:
    """Add three prediction columns to `docs`, replacing any with the same name. Empty input returns no rows.

    - `lang_pred`: the closest language to the full text, with ties broken by language frequency. Set to `und` if
      the text is null or contains no letters, or if `profiles` has no languages.
    - `score`: 1 minus the out-of-place distance normalized by its maximum possible value; 0 for `und`.
    - `margin`: the difference between the best and second-best scores.
    """
    predictions = map_text_blocks(
        lambda texts: _predict_languages(texts, profiles, text_profile_size),
        _FIELDS,
        _BLOCK_BYTES,
    )
    return with_struct_fields(docs, predictions, _FIELDS)


def keep_identified(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.2,
    min_margin: float = 0.02,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose language prediction meets `min_score` and `min_margin`.

    Texts that are null or contain no letters are dropped. If `profiles` is empty, all other rows are kept unscored.
    """
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    scored_df = identify_language(nested_df, profiles)
    is_confident = (
        (F.col("score") > 0)
        & (F.col("score") >= min_score)
        & (F.col("margin") >= min_margin)
    )
    return scored_df.filter(is_confident).select("row.*")


def _predict_languages(
    texts: pa.Array, profiles: LanguageProfiles, text_profile_size: int
) -> dict[str, object]:
    n_texts = len(texts)
    if not profiles.languages:
        return {
            "lang_pred": [UNDETERMINED] * n_texts,
            "score": np.zeros(n_texts),
            "margin": np.zeros(n_texts),
        }
    text_ids, grams, ranks = _top_grams(
        texts, profiles.longest_gram, min(text_profile_size, profiles.size)
    )
    starts = np.searchsorted(profiles.grams, grams)
    n_matches = np.searchsorted(profiles.grams, grams, side="right") - starts
    matches = np.repeat(
        starts - lengths_to_offsets(n_matches)[:-1], n_matches
    ) + np.arange(n_matches.sum())
    # An n-gram missing from a profile gets the maximum distance (the profile size), so it contributes zero.
    similarity = profiles.size - np.abs(
        profiles.ranks[matches] - np.repeat(ranks, n_matches)
    )
    # An extra column of zeros provides the second-best score when there is only one language.
    n_cols = len(profiles.languages) + 1
    gram_counts = np.bincount(text_ids, minlength=n_texts)
    totals = np.bincount(
        np.repeat(text_ids, n_matches) * n_cols + profiles.language[matches],
        similarity,
        n_texts * n_cols,
    )
    scores = (
        totals.reshape(n_texts, n_cols)
        / (np.maximum(gram_counts, 1) * profiles.size)[:, None]
    )
    second_best, best = np.sort(scores, axis=1)[:, -2:].T
    labels = np.array(profiles.languages, object)[scores[:, :-1].argmax(axis=1)]
    return {
        "lang_pred": np.where(gram_counts > 0, labels, UNDETERMINED),
        "score": best,
        "margin": best - second_best,
    }


def _top_grams(
    texts: pa.Array, longest_gram: int, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's top `size` n-grams as (text index, n-gram hash, rank). Frequency ties are broken by hash."""
    text_ids, grams, counts = _count_grams(texts, np.arange(len(texts)), longest_gram)
    max_count = int(counts.max(initial=0))
    index_bits = len(grams).bit_length()
    order = (
        np.sort(
            (text_ids * (max_count + 1) + max_count - counts) << index_bits
            | np.arange(len(grams))
        )
        & (1 << index_bits) - 1
    )
    ranks = np.arange(len(grams)) - lengths_to_offsets(np.bincount(text_ids))[text_ids]
    in_profile = ranks < size
    return text_ids[in_profile], grams[order[in_profile]], ranks[in_profile]


def _count_grams(
    texts: pa.Array, group_ids: np.ndarray, longest_gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams in lowercased, space-padded words and return sorted (group id, n-gram hash, count) arrays."""
    strings = to_python_strings(texts)
    # Each text's span includes its leading space. An n-gram is assigned to the span it starts in.
    codepoints = code_points(" " + " ".join(strings) + " ")
    offsets = lengths_to_offsets([len(string) + 1 for string in strings])
    prefixes = group_ids.astype(np.uint64) << _GRAM_BITS
    chunk_counts = []
    for start in range(0, offsets[-1], _CHARACTERS_AT_ONCE):
        stop = start + _CHARACTERS_AT_ONCE
        prefix = np.repeat(prefixes, np.diff(offsets.clip(start, stop)))
        keys = _gram_keys(codepoints[start : stop + longest_gram], prefix, longest_gram)
        chunk_counts.append(np.unique(keys, return_counts=True))
    keys, counts = map(np.concatenate, zip(*chunk_counts, strict=True))
    if len(chunk_counts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
    return (
        (keys >> _GRAM_BITS).astype(np.int64),
        (keys << _OWNER_BITS >> _OWNER_BITS).astype(np.int64),
        counts,
    )


def _gram_keys(
    codepoints: np.ndarray, prefix: np.ndarray, longest_gram: int
) -> np.ndarray:
    """Return a packed (prefix, hash) key for each n-gram starting in the first `len(prefix)` characters."""
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    letter_lookup = np.zeros(unique_codepoints[-1] + 1, np.uint64)
    letter_lookup[unique_codepoints] = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, unique_codepoints)
    ]
    letters = letter_lookup[codepoints]
    keys = []
    hashes = np.zeros(len(letters), np.uint64)
    is_letter = letters != 0
    interior_is_alpha = is_letter[1:]
    for n in range(1, min(longest_gram, len(letters)) + 1):
        n_positions = len(letters) - n + 1
        hashes = (
            hashes[:n_positions] + letters[n - 1 :] + np.uint64(1)
        ) * HASH_MULTIPLIER
        if n <= 2:
            in_word = is_letter[:n_positions] | is_letter[n - 1 :]
        else:
            in_word = interior_is_alpha = (
                interior_is_alpha[:n_positions] & is_letter[n - 2 : -1]
            )
        keys.append(
            (prefix[:n_positions] | hashes[: len(prefix)] >> _OWNER_BITS)[
                in_word[: len(prefix)]
            ]
        )
    return np.concatenate(keys)
