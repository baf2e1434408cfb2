"""Tests that compare transducer-based token counts with the reference tokenizers library."""

from __future__ import annotations

import random
from base64 import b64encode

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from queueframe.llm.corpus import read_corpus
from queueframe.llm.queries import token_counts
from queueframe.llm.token_counts import CHUNK_SIZE, WordBpe, count_block, count_tokens
from queueframe.llm.transducer import CountingTransducer
from tests.llm.texts import (
    collect_by_id,
    make_numbered_documents,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import get_sample_data_dir

TOKENIZER = WordBpe.load(tokenizer_file())
REFERENCE_TOKENIZER = Tokenizer.from_file(str(tokenizer_file()))
TRANSDUCER = CountingTransducer(TOKENIZER.merges)

FRAGMENTS = [
    *"' 's 't 're 'r 've 'v 'll 'l 'm 'd 'S e l a aaaa ing the 1 23 ½ ٣ ! ... - _ İ ß Σ ǅ é 語 😀".split(),
    *(
        " ",
        "\n",
        "\u00a0",
        "\x85",
        "\x1c",
        "\u200b",
        "\u0301",
        "\x00",
        "\u1100",
        "\u1161",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "</w>"),
]


def reference_token_counts(texts: list[str]) -> list[int]:
    return [
        len(encoded)
        for encoded in REFERENCE_TOKENIZER.encode_batch(texts, add_special_tokens=False)
    ]


def assert_counts_match_reference(
    texts: list[str], transducer: CountingTransducer = TRANSDUCER
) -> None:
    assert count_block(
        texts, transducer, TOKENIZER.specials
    ).tolist() == reference_token_counts(texts)


def test_contractions_digits_marks_and_special_tokens():
    rng = random.Random(1)
    assert_counts_match_reference(
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(20_000)]
    )


@settings(max_examples=40, deadline=None, database=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=40))
def test_arbitrary_unicode(texts):
    assert_counts_match_reference(texts)


def test_long_words_with_ambiguous_chunk_start_states():
    rng = random.Random(2)
    units = ("a", "!", "-", "ha", "abc", "😀")
    runs = [
        prefix + unit * (5000 // len(unit))
        for unit in units
        for prefix in ("", "x", "so ")
    ]
    assert_counts_match_reference(
        [
            *runs,
            "".join(rng.choices("abcdefgh", k=20_000)),
            "".join(rng.choices("日本語の", k=5000)),
        ]
    )


def test_text_lengths_around_chunk_boundaries():
    assert_counts_match_reference(
        [
            ("it's wonderful " * 60)[:length]
            for length in range(CHUNK_SIZE - 20, 2 * CHUNK_SIZE + 20)
        ]
    )


def test_transition_cache_resets_do_not_change_counts():
    bounded_transducer = CountingTransducer(TOKENIZER.merges, max_transitions=10)
    for text in ("hello world", "hello wonderful world", "worlds"):
        assert_counts_match_reference([text], bounded_transducer)


def test_transition_cache_stays_bounded_on_long_text_without_whitespace(monkeypatch):
    monkeypatch.setattr("queueframe.llm.token_counts._PIECE_CHARACTERS", 500)
    rng = random.Random(3)
    bounded_transducer = CountingTransducer(TOKENIZER.merges, max_transitions=1000)
    texts = [
        b64encode(rng.randbytes(30_000)).decode(),
        "",
        "".join(rng.choices(FRAGMENTS, k=5000)),
    ]
    assert_counts_match_reference(texts, bounded_transducer)
    assert bounded_transducer._known < 2500


def test_counts_match_reference_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.001")
    texts = collect_by_id(read_corpus(spark, data_dir), "text")
    counts = zip(
        texts.items(), reference_token_counts(list(texts.values())), strict=True
    )
    expected = {
        doc_id: (len(text.encode()), count, count > 2048)
        for (doc_id, text), count in counts
    }
    assert (
        collect_by_id(
            token_counts(spark, data_dir), "n_bytes", "n_tokens", "over_limit"
        )
        == expected
    )


def test_null_empty_and_very_long_texts(spark):
    docs = with_clashing_columns(
        make_numbered_documents(spark, [None, "", " \n", "héllo " * 500_000])
    )
    expected = {
        0: (0, 0),
        1: (0, 0),
        2: (2, 0),
        3: (3_500_000, 500_000 * reference_token_counts(["héllo"])[0]),
    }
    assert (
        collect_by_id(count_tokens(docs, TOKENIZER), "n_bytes", "n_tokens") == expected
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a lower-casing"):
        WordBpe.load(tokenizer_file("byte_bpe_50k.json"))
