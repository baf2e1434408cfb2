"""Tests for quality metrics, quantile sketches and adaptive thresholds."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from queueframe.llm.corpus import read_corpus
from queueframe.llm.quality_rules import apply_rules, learn_thresholds, measure_quality
from queueframe.llm.queries import quality_verdicts
from queueframe.llm.sketches import ACCURACY, merge, quantiles, sketch
from tests.llm.texts import (
    collect_by_id,
    document,
    documents,
    make_numbered_documents,
    prose,
    with_clashing_columns,
)
from tests.support import frame, collect_rows, get_sample_data_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def brute_force(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def run_quality_rules(docs, **options):
    metrics = measure_quality(docs)
    return apply_rules(metrics, learn_thresholds(metrics, **options))


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        " \r\n",
        "é😀\x0b",
        "<#>\x0c",
        "\u00a0",
        "\x1c\t",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(400)]
    texts += [
        None,
        "",
        "a " * 8,
        "a " * 8,
        "a " * 9,
        prose(1, 200_000) + "\n" + prose(1, 200_000),
    ]
    actual = collect_by_id(
        measure_quality(make_numbered_documents(spark, texts)), *BASE_COUNT_COLUMNS
    )
    assert actual == dict(enumerate(map(brute_force, texts)))


def test_sketches_merge_exactly_and_estimate_quantiles_within_tolerance(spark):
    rng = random.Random(4)
    rows = [
        (n % 3, 0.0 if n % 5 == 0 else rng.lognormvariate(0, 2)) for n in range(3000)
    ]
    values = frame(spark, [*rows, (0, None)], "part int, value double").selectExpr(
        "*", "'all' AS whole"
    )
    merged = merge(sketch(values, ["whole", "part"], "value"), ["whole"])
    assert collect_rows(merged) == collect_rows(
        sketch(values.repartition(7), ["whole"], "value")
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    sorted_values = sorted(value for _, value in rows)
    actual = quantiles(merged, ["whole"], probabilities).first()
    assert actual.n == 3000
    for name, probability in probabilities.items():
        assert actual[name] == pytest.approx(
            sorted_values[math.ceil(probability * 3000) - 1], rel=1.001 * ACCURACY
        )


def test_thresholds_are_per_source_with_language_fallback_for_small_groups(spark):
    def make_code_text(seed):
        return prose(seed).replace(" ", " && ", 30)

    rows = [document(n, prose(n), source=None) for n in range(90)]
    rows += [document(100 + n, make_code_text(n), source="code") for n in range(25)]
    rows += [
        document(200, make_code_text(200), source=None),
        document(201, make_code_text(201), source="tiny"),
    ]
    rows += [document(202, prose(202), "zz", "tiny")]
    verdicts = collect_by_id(
        run_quality_rules(with_clashing_columns(documents(spark, rows)), min_group=20),
        "kept",
        "outliers",
    )
    assert {doc_id for doc_id, (kept, _) in verdicts.items() if not kept} == {200, 201}
    assert "symbols" in verdicts[200][1]


def test_verdicts_match_exact_quartiles_except_near_thresholds(spark):
    rng = random.Random(6)
    symbol_counts = {n: int(rng.lognormvariate(2 + n % 2, 1.2)) for n in range(400)}
    rows = [
        document(n, f"{prose(n, 100)}{'#' * count}", source=str(n % 2))
        for n, count in symbol_counts.items()
    ]
    actual, expected = (
        collect_by_id(run_quality_rules(documents(spark, rows)), "kept"),
        {},
    )
    for source in "01":
        counts_by_id = {row[0]: brute_force(row[1]) for row in rows if row[3] == source}
        # Track each document's highest ratio of metric to upper threshold, across word length and symbol rate.
        max_ratios = dict.fromkeys(counts_by_id, 0.0)
        for column, min_iqr in ((1, 0.5), (2, 0.05)):
            values = {
                n: counts[column] / counts[0] for n, counts in counts_by_id.items()
            }
            q1, q3 = (
                sorted(values.values())[math.ceil(probability * len(values)) - 1]
                for probability in (0.25, 0.75)
            )
            max_ratios = {
                n: max(max_ratios[n], values[n] / (q3 + 3 * max(q3 - q1, min_iqr)))
                for n in counts_by_id
            }
        expected |= {
            n: ratio < 1
            for n, ratio in max_ratios.items()
            if abs(ratio - 1) > 3 * ACCURACY
        }
    assert len(expected) > 390 and 5 < list(expected.values()).count(False) < 40
    assert {n: actual[n] for n in expected} == expected


def test_fixed_rules_at_boundary_values(spark):
    def make_repetitive_text(n_words):
        return " ".join(
            f"w{n}" for n in [*range(15), *range(15), *range(100, 70 + n_words)]
        )

    texts = [
        prose(1, 19),
        prose(1, 20),
        make_repetitive_text(100),
        make_repetitive_text(99),
        None,
    ]
    verdicts = collect_by_id(
        run_quality_rules(make_numbered_documents(spark, texts)), "base_failed", "kept"
    )
    assert [verdicts[n][0] for n in range(5)] == [True, False, False, True, True]
    assert not any(failed and kept for failed, kept in verdicts.values())


def test_drops_low_quality_and_keeps_clean_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    verdicts = (
        quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .join(read_corpus(spark, data_dir, "labels"), "doc_id")
    )
    keep_rates = dict(
        verdicts.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.98
    assert keep_rates[0] <= 0.1
