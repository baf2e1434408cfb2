"""Quality rules with adaptive thresholds per language and source.

Typical word lengths and symbol ratios differ between German and French, or prose and code. Each signal
therefore gets a quantile sketch per language and source, and a document fails if it is an interquartile
range (IQR) outlier in its group. Small groups fall back to the merged language-level or global sketch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queueframe.llm.blocks import TextSegments, map_text_blocks, split_words
from queueframe.llm.corpus import with_struct_fields, literal_map
from queueframe.llm.sketches import merge, quantiles, sketch
from queueframe.storage.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_capital_words",
    "n_letterless_words",
)


class Signal(NamedTuple):
    """A ratio of two count columns. `min_spread` is a lower bound on the IQR for groups with little variation."""

    count: str
    per: str
    min_spread: float
    low_is_bad: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, low_is_bad=True),
    "symbols": Signal("n_symbols", "n_words", 0.05),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.15),
    "repeats": Signal("n_repeat_words", "n_words", 0.08),
    "capitals": Signal("n_capital_words", "n_words", 0.05),
    "letterless_words": Signal("n_letterless_words", "n_words", 0.05),
}


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add or overwrite the `COUNT_COLUMNS`, computed over each document's full text.

    Words are split on ASCII whitespace. All counts are 0 for a null text. `n_lines` counts non-blank lines, and
    `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts the words covered by
    n-grams of length `REPEAT_WINDOW` that occur more than once in the document.
    """
    return with_struct_fields(
        docs,
        map_text_blocks(_count, dict.fromkeys(COUNT_COLUMNS, pa.int64())),
        COUNT_COLUMNS,
    )


def learn_thresholds(
    metrics: DataFrame, iqr_multiplier: float = 3.0, min_group: int = 100
) -> DataFrame:
    """Compute `limits`, a map from signal to (low, high), for each `lang` and `source`, including null keys.

    The limits are `iqr_multiplier` times the IQR below Q1 and above Q3. Documents with no words are excluded.
    """
    signal_structs = [
        F.struct(F.lit(name).alias("signal"), _signal_ratio(signal).alias("value"))
        for name, signal in SIGNALS.items()
    ]
    grouping_sets = (["signal", "lang", "source"], ["signal", "lang"], ["signal"])
    sketches = materialize(
        sketch(
            metrics.select("lang", "source", F.inline(F.array(*signal_structs))),
            grouping_sets[0],
            "value",
        )
    )
    group_stats, lang_stats, global_stats = (
        quantiles(merge(sketches, keys), keys, {"q1": 0.25, "q3": 0.75}).select(
            *keys, F.struct("n", "q1", "q3").alias(name)
        )
        for name, keys in zip(
            ("own", "language", "overall"), grouping_sets, strict=True
        )
    )
    lang_stats = lang_stats.withColumnsRenamed(
        {"signal": "its_signal", "lang": "its_lang"}
    )
    joined = group_stats.join(
        lang_stats, F.expr("signal = its_signal AND lang <=> its_lang")
    ).join(global_stats, "signal")
    quartiles = (
        F.when(F.col("own.n") >= min_group, F.col("own"))
        .when(F.col("language.n") >= min_group, F.col("language"))
        .otherwise(F.col("overall"))
    )
    min_spreads = literal_map(
        {name: signal.min_spread for name, signal in SIGNALS.items()}
    )
    margin = iqr_multiplier * F.greatest(
        quartiles.q3 - quartiles.q1, min_spreads[F.col("signal")]
    )
    limits = F.struct(
        (quartiles.q1 - margin).alias("low"), (quartiles.q3 + margin).alias("high")
    )
    limits_by_signal = F.map_from_entries(F.collect_list(F.struct("signal", limits)))
    return joined.groupBy("lang", "source").agg(limits_by_signal.alias("limits"))


def apply_rules(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Evaluate the quality rules for each row, adding or overwriting `base_failed`, `outliers` and `kept`.

    `base_failed` is true for texts with fewer than `MIN_WORDS` words, including null and empty texts, or with more
    than `MAX_REPEAT_PERCENT` percent of their words in repeated n-grams. `outliers` lists the signals outside the
    group's inclusive limits; groups without thresholds are unbounded. `kept` is true if both checks pass.
    Empty input has no thresholds and produces an empty DataFrame.
    """
    join_condition = F.expr(
        "doc.lang <=> learned.lang AND doc.source <=> learned.source"
    )
    docs = metrics.drop("base_failed", "outliers", "kept").alias("doc")
    joined = docs.join(materialize(thresholds).alias("learned"), join_condition, "left")

    def flag_outlier(name: str, signal: Signal) -> Column:
        value = _signal_ratio(signal)
        limits = F.col("learned.limits")[name]
        return F.when(
            (value > limits.high) | (F.lit(signal.low_is_bad) & (value < limits.low)),
            name,
        )

    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    outliers = F.array_compact(
        F.array(*(flag_outlier(name, signal) for name, signal in SIGNALS.items()))
    )
    flagged = joined.select(
        "doc.*", base_failed.alias("base_failed"), outliers.alias("outliers")
    )
    return flagged.withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))


def _signal_ratio(signal: Signal) -> Column:
    return F.try_divide(signal.count, signal.per)


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    def count_per_doc(
        doc_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_idx, weights, len(texts)).astype(np.int64)

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return count_per_doc(
            words.owner, vocab_values.to_numpy(zero_copy_only=False)[words.ids]
        )

    words = split_words(texts)
    lines = TextSegments.of(pc.split_pattern(texts, "\n"))
    lines = lines.without_empty(pc.ascii_trim_whitespace(lines.distinct))
    word_lengths = pc.utf8_length(words.distinct)
    return {
        "n_words": count_per_doc(words.owner),
        "word_chars": sum_over_words(word_lengths),
        "n_symbols": sum_over_words(pc.count_substring_regex(words.distinct, SYMBOLS)),
        "n_lines": count_per_doc(lines.owner),
        "n_dup_lines": count_per_doc(
            lines.owner, pd.Index(lines.owner << 32 | lines.ids).duplicated()
        ),
        "n_repeat_words": count_per_doc(words.owner, _repeated_word_mask(words)),
        "n_capital_words": sum_over_words(
            pc.and_(pc.utf8_is_upper(words.distinct), pc.greater(word_lengths, 2))
        ),
        "n_letterless_words": sum_over_words(
            pc.invert(pc.match_substring_regex(words.distinct, r"\pL"))
        ),
    }


def _repeated_word_mask(words: TextSegments) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of length `REPEAT_WINDOW` that repeats within its document.

    Prefix doubling assigns collision-free IDs: the IDs of two adjacent n-grams identify one of twice the length.
    A unique n-gram cannot be part of a longer repeated one, so unique n-grams are pruned at each iteration.
    """
    starts = np.arange(len(words.ids))
    ngram_keys = words.owner << 32 | words.ids
    width = 1
    while True:
        ngram_ids, _ = pd.factorize(ngram_keys)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if width == REPEAT_WINDOW:
            break
        step = min(width, REPEAT_WINDOW - width)
        id_by_position = np.full(len(words.ids) + step, -1)
        id_by_position[starts] = ngram_ids
        next_ids = id_by_position[starts + step]
        can_extend = (next_ids >= 0) & (
            words.owner.take(starts + step, mode="clip") == words.owner[starts]
        )
        starts = starts[can_extend]
        ngram_keys = (ngram_ids << 32 | next_ids)[can_extend]
        width = width + step
    mask = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask
