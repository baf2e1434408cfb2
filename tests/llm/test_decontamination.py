"""Tests for benchmark decontamination with spaced seeds."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from queueframe.llm import corpus, decontamination
from queueframe.llm.corpus import SCHEMAS
from queueframe.llm.decontamination import (
    SeedFamily,
    find_overlaps,
    flag_contaminated,
    remove_contaminated,
    benchmark_coverage_report,
)
from tests.llm.texts import (
    collect_by_id,
    document,
    documents,
    make_numbered_documents,
    prose,
    with_clashing_columns,
)
from tests.support import frame, collect_rows

BENCHMARK_WORDS = [f"w{i}" for i in range(13)]


def benchmark(spark, *texts):
    return frame(spark, enumerate(texts), SCHEMAS["benchmark"])


def brute_force_matches(text: str, items: list[str]) -> set[tuple[int, int, int]]:
    """Return (min item_id, first_word, last_word) per merged overlap by trying every item window at every offset."""
    words = re.findall(r"\w+", text.lower())
    spans = set()
    passages = []
    for item_id, item_words in enumerate(
        re.findall(r"\w+", item.lower()) for item in items
    ):
        size = min(len(item_words), 13)
        min_matches = size - (size >= 7) - (size >= 13)
        for window in (
            {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)}
            if size >= 5
            else ()
        ):
            for start in range(-2, len(words)):
                match_positions = [
                    i
                    for i, word in enumerate(window, start)
                    if 0 <= i < len(words) and words[i] == word
                ]
                if len(match_positions) >= min_matches:
                    spans.add((match_positions[0], match_positions[-1], item_id))
    for first, last, item_id in sorted(spans):
        if passages and first <= passages[-1][2]:
            prev_item_id, first, prev_last = passages.pop()
            item_id = min(prev_item_id, item_id)
            last = max(prev_last, last)
        passages.append((item_id, first, last))
    return set(passages)


def assert_equals_brute_force(spark, texts, items):
    expected = {
        (doc_id, *passage): 1
        for doc_id, text in enumerate(texts)
        for passage in brute_force_matches(text, items)
    }
    overlaps_df = find_overlaps(
        make_numbered_documents(spark, texts), benchmark(spark, *items)
    )
    assert len(expected) > 20
    assert (
        collect_rows(overlaps_df, "doc_id", "item_id", "first_word", "last_word")
        == expected
    )


def test_flags_any_two_word_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            [
                "before",
                *(
                    "other" if i in positions else w
                    for i, w in enumerate(BENCHMARK_WORDS)
                ),
                "after",
            ]
        )
        for positions in substitutions
    ]
    flagged = collect_by_id(
        flag_contaminated(
            make_numbered_documents(spark, texts),
            benchmark(spark, " ".join(BENCHMARK_WORDS)),
        ),
        "contaminated",
    )
    assert flagged == {
        doc_id: len(positions) == 2 for doc_id, positions in enumerate(substitutions)
    }


@pytest.mark.parametrize(("filter_bits", "max_partners"), [(1 << 28, 16), (64, 1)])
def test_overlaps_match_brute_force_regardless_of_filter_saturation_and_hot_seeds(
    spark, monkeypatch, filter_bits, max_partners
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    monkeypatch.setattr(decontamination, "_MAX_PARTNERS", max_partners)
    rng = random.Random(5)
    items = [
        " ".join(rng.choices("abc", k=length))
        for length in (30, 22, 13, 40, 12, 10, 7, 6, 4)
    ]
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 400))) for _ in range(40)]
    assert_equals_brute_force(spark, texts + items, items)


def test_repeated_words_and_shared_prompt_do_not_cause_join_explosion(spark):
    def make_prompted_texts(prefix, count):
        return [
            f"{' '.join(BENCHMARK_WORDS)} now {' '.join(f'{prefix}{n}x{i}' for i in range(8))}"
            for n in range(count)
        ]

    def count_matches(size):
        texts = ["0 " * 50 * size, *make_prompted_texts("text", size)]
        items = ["0 " * 3 * size, *make_prompted_texts("item", size)]
        return (
            decontamination._OverlapSearch(
                make_numbered_documents(spark, texts),
                benchmark(spark, *items),
                SeedFamily(),
            )
            .matches()
            .count()
        )

    assert count_matches(400) <= 4 * count_matches(100)
    items = ["0 " * 30, *make_prompted_texts("item", 30)]
    assert_equals_brute_force(
        spark, ["0 " * 500, *make_prompted_texts("text", 25), items[9][20:]], items
    )


def test_finds_overlap_at_end_of_long_text_ignoring_case_punctuation_and_line_breaks(
    spark,
):
    reformatted_item = " |\n".join(f"{word.upper()}!!" for word in BENCHMARK_WORDS)
    docs_df = make_numbered_documents(
        spark, [f"{prose(1, 400_000)} {reformatted_item}", prose(2), None, ""]
    )
    actual = collect_by_id(
        flag_contaminated(docs_df, benchmark(spark, " ".join(BENCHMARK_WORDS))),
        "n_overlaps",
        "longest_overlap",
    )
    assert actual == {0: (1, 13), 1: (0, 0), 2: (0, 0), 3: (0, 0)}


def test_overlaps_do_not_cross_document_boundaries(spark):
    docs_df = make_numbered_documents(
        spark, [" ".join(BENCHMARK_WORDS[:7]), " ".join(BENCHMARK_WORDS[7:])]
    ).coalesce(1)
    assert find_overlaps(docs_df, benchmark(spark, " ".join(BENCHMARK_WORDS))).isEmpty()


def test_short_items_tolerate_one_substitution_and_items_below_min_words_are_reported(
    spark, caplog
):
    items = [[f"i{size}x{i}" for i in range(size)] for size in range(4, 13)]
    cases = [
        (item, replaced_index)
        for item in items
        for replaced_index in range(-1, len(item))
    ]
    texts = [
        " ".join(
            "other" if i == replaced_index else word for i, word in enumerate(item)
        )
        for item, replaced_index in cases
    ]
    benchmark_df = benchmark(spark, *map(" ".join, items), "", None)
    expected = [
        len(item) >= (5 if replaced_index < 0 else 7) for item, replaced_index in cases
    ]
    assert collect_by_id(
        flag_contaminated(make_numbered_documents(spark, texts), benchmark_df),
        "contaminated",
    ) == dict(enumerate(expected))
    assert "3 benchmark items have fewer than 5 words" in caplog.text
    assert set(
        collect_rows(
            benchmark_coverage_report(benchmark_df).filter("NOT searched"),
            "item_id",
            "n_words",
        )
    ) == {(0, 4), (9, 0), (10, 0)}
    assert (
        find_overlaps(
            make_numbered_documents(spark, texts[:2]),
            benchmark_df,
            SeedFamily(min_words=1),
        ).count()
        == 1
    )


@pytest.mark.parametrize("broadcast_rows", [1000, -1])
def test_removes_by_text_when_ids_are_duplicated_or_null(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    leaked_text = " ".join(BENCHMARK_WORDS)
    clean_rows = [
        document(1, prose(1)),
        document(None, prose(2)),
        document(2, None),
        document(2, None),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            document(1, leaked_text),
            document(1, leaked_text),
            document(None, leaked_text),
        ],
    )
    decontaminated_df = remove_contaminated(
        with_clashing_columns(docs_df), benchmark(spark, leaked_text)
    )
    assert collect_rows(decontaminated_df) == collect_rows(
        with_clashing_columns(documents(spark, clean_rows))
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask finds"):
        SeedFamily(masks=("######",))
