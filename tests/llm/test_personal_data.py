"""Tests for PII detection by anchor expansion. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from queueframe.llm.corpus import read_corpus
from queueframe.llm.personal_data import (
    BASE_KINDS,
    build_anchor_automaton,
    find_personal_data,
    mask_personal_data,
    find_spans,
)
from queueframe.llm.queries import personal_data_spans
from tests.llm.texts import (
    collect_by_id,
    make_numbered_documents,
    prose,
    with_clashing_columns,
)
from tests.support import get_sample_data_dir

ANCHOR_AUTOMATON = build_anchor_automaton()


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_spans_by_regex(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in find_spans(text, ANCHOR_AUTOMATON)
    ]


def test_parsers_match_regex_reference():
    rng = random.Random(6)
    fragments = [
        *"0123456789....  --++@@()ab_é😀٣\n",
        "255",
        "256",
        "007",
        "1.2",
        "a.b",
        "4111 1111 ",
        "+1 ",
        "5550100",
    ]
    seen_kinds = set()
    for _ in range(40_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 30)))
        expected = find_spans_by_regex(text)
        assert [
            span for span in find_spans(text, ANCHOR_AUTOMATON) if span[0] in BASE_KINDS
        ] == expected, text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    ("text", "kind", "item"),
    [
        ("Phone: (555) 010-0199.", "local_phone", "(555) 010-0199"),
        ("call tel:5550100199 now", "local_phone", "5550100199"),
        ("from 2001:db8::8a2e:7334.", "ipv6", "2001:db8::8a2e:7334"),
        ("see ftp://ann:pw@localhost/x", "login_url", "ftp://ann:pw@localhost"),
        ("at 221 Old Baker Street, left", "street", "221 Old Baker Street"),
        (
            "IBAN GB82 WEST 1234 5698 7654 32 is mine",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("Account no. 1234-5678 was closed", "account", "1234-5678"),
        ("SSN: 123-45-6789", "ssn", "123-45-6789"),
        ('access_token = "0a1b2c3d4e5f"', "secret", "0a1b2c3d4e5f"),
    ],
)
def test_detects_pii_from_schemes_and_context_keywords(text, kind, item):
    assert (kind, item) in detect_pii(text)


@pytest.mark.parametrize(
    "text",
    [
        "IBAN GB83 WEST 1234 5698 7654 33",
        "the accountant had 1234567 ideas; a token of thanks; password: unknown",
        "std::vector at 12:30:45 on https://example.com/a@b, version 1.2.3",
        "SSN 000-12-3456 and 5 cars in the street",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert detect_pii(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "a@",
        "+1 ",
        ":",
        "a.",
        "token=",
        "token=a",
        "iban ",
        "fax ",
        "http://",
    ],
)
def test_long_runs_of_anchors_take_linear_time(unit):
    assert all(
        0 <= start < end
        for _, start, end in find_spans(unit * 60_000, ANCHOR_AUTOMATON)
    )


def test_offsets_use_code_points_and_masking_merges_overlaps(spark):
    texts = [
        "😀İ a@b.c",
        None,
        "",
        "+1 411 111 1111 111 or 1.2.3.4@x.org!",
        f"{prose(1, 400_000)} 1.2.3.4",
    ]
    docs = with_clashing_columns(make_numbered_documents(spark, texts))
    spans = collect_by_id(find_personal_data(docs), "spans")
    assert [list(map(tuple, spans[n])) for n in range(len(texts))] == [
        find_spans_by_regex(text or "") for text in texts
    ]
    masked = collect_by_id(mask_personal_data(docs), "text")
    assert [masked[n] for n in range(4)] == [
        "😀İ <EMAIL>",
        None,
        "",
        "<PHONE> or <EMAIL>!",
    ]


def test_spans_match_regex_reference_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    expected = {}
    for doc_id, text in collect_by_id(read_corpus(spark, data_dir), "text").items():
        spans = find_spans_by_regex(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected[doc_id] = (
            *(sum(span[0] == kind for span in spans) for kind in BASE_KINDS),
            digest,
        )
    assert (
        collect_by_id(
            personal_data_spans(spark, data_dir),
            "n_email",
            "n_ip",
            "n_card",
            "n_phone",
            "base_sha256",
        )
        == expected
    )
