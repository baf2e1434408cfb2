"""Detect and mask personal data (PII) by expanding anchor matches.

A single Aho-Corasick pass finds all anchors in a text: at signs, digits, URL schemes and keywords such
as `IBAN`. From each anchor, a small deterministic parser scans outwards to the candidate's boundaries
and validates it. Parsers never rescan consumed input, so runtime is linear in the text length.
"""

from __future__ import annotations

import ipaddress
import string
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.llm.blocks import map_text_blocks, to_python_strings

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = _DIGITS | frozenset(string.ascii_letters)
_MAILBOX_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_IPV6_CHARS = frozenset(string.hexdigits + ":.")
_AUTHORITY_CHARS = _ALPHANUMERIC | frozenset("-._~%!$&*+=:@[]")
_CREDENTIAL_CHARS = _ALPHANUMERIC | frozenset("-._~+/=!@#$%^&*")
_LABEL_SEPARATORS = frozenset(" \t:#.=\"'")

_SCHEMES = ("http", "https", "ftp", "sftp", "ssh", "postgresql", "mysql")
# Words allowed between a keyword and its value, as in "account number:".
_LABEL_WORDS = ("number", "no", "nr", "id", "is")

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class _ParseResult(NamedTuple):
    """A parsed span and whether it is PII. Subsequent anchors of the same kind before `end` are skipped."""

    start: int
    end: int
    valid: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add or overwrite the `spans` column with an array of (kind, start, end) PII matches.

    Offsets are in code points, and `end` is exclusive. Spans are sorted by start, then by kind in `KINDS` order.
    Spans of the same kind never overlap, but spans of different kinds may. Null and empty texts have no spans.
    Empty input produces an empty DataFrame.
    """

    def detect_batch(texts: pa.Array) -> dict[str, list]:
        automaton = build_anchor_automaton()
        return {
            "spans": [find_spans(text, automaton) for text in to_python_strings(texts)]
        }

    return docs.withColumn(
        "spans", map_text_blocks(detect_batch, {"spans": _SPANS_TYPE}).spans
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans are merged under the first span's kind. Null texts and all other columns are unchanged.
    """

    def mask_batch(texts: pa.Array) -> dict[str, list]:
        automaton = build_anchor_automaton()
        return {
            "text": [
                _mask_spans(text, find_spans(text, automaton))
                for text in to_python_strings(texts)
            ]
        }

    masked = map_text_blocks(mask_batch, {"text": pa.string()}).text
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked))


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that yields the length and kind of each anchor in lowercase text."""
    automaton = ahocorasick.Automaton()
    for kind, (anchors, _) in _PARSERS.items():
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), kind))
    automaton.make_automaton()
    return automaton


def find_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for every PII match in `text`."""
    consumed_until = dict.fromkeys(_PARSERS, 0)
    spans = []
    # Lowercasing bytes affects only ASCII letters, which preserves character offsets.
    for last_index, (length, kind) in automaton.iter(text.encode().lower().decode()):
        if (anchor_start := last_index + 1 - length) >= consumed_until[kind]:
            result = _PARSERS[kind][1](
                text, anchor_start, last_index + 1, consumed_until[kind]
            )
            if result:
                consumed_until[kind] = result.end
                if result.valid:
                    spans.append((kind, result.start, result.end))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _scan_forward(text: str, at: int, allowed: frozenset[str]) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _scan_backward(text: str, at: int, floor: int, allowed: frozenset[str]) -> int:
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _scan_groups(
    text: str,
    at: int,
    allowed: frozenset[str],
    separators: str,
    most: int | None = None,
) -> tuple[list[str], int]:
    """Return the groups of allowed characters from `at`, delimited by single separators, and their end offset."""
    groups, end = [], at
    while len(groups) != most and (group_end := _scan_forward(text, at, allowed)) > at:
        groups.append(text[at:group_end])
        end, at = group_end, group_end + 1
        if group_end == len(text) or text[group_end] not in separators:
            break
    return groups, end


def _find_value_start(text: str, at: int, after: int) -> int | None:
    """Return the offset of the value following a keyword, or None if the keyword is part of a longer word."""
    if (
        text[max(at - 1, 0) : at].isalnum()
        or text[after : after + 1].isalnum()
        and text[after - 1] != ":"
    ):
        return None
    start = _scan_forward(text, after, _LABEL_SEPARATORS)
    for word in _LABEL_WORDS:
        end = start + len(word)
        if text[start:end].lower() == word and not text[end : end + 1].isalnum():
            return _scan_forward(text, end, _LABEL_SEPARATORS)
    return start


def _parse_email(text: str, at: int, after: int, floor: int) -> _ParseResult | None:
    start = _scan_backward(text, at, floor, _MAILBOX_CHARS)
    labels, end = _scan_groups(text, after, _DOMAIN_LABEL_CHARS, ".")
    return _ParseResult(start, end, True) if start < at and len(labels) > 1 else None


def _parse_ipv4(text: str, at: int, after: int, floor: int) -> _ParseResult | None:
    start = _scan_backward(text, at, floor, _DIGITS)
    parts, end = _scan_groups(text, start, _DIGITS, ".", most=4)
    if len(parts) < 4:
        return None
    octets = (part.lstrip("0") or "0" for part in parts)
    return _ParseResult(
        start, end, all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    )


def _parse_card(text: str, at: int, after: int, floor: int) -> _ParseResult:
    groups, end = _scan_groups(text, at, _DIGITS, " -")
    digits = "".join(groups)
    return _ParseResult(at, end, 12 <= len(digits) <= 19 and _passes_luhn(digits))


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _scan_phone_digits(text: str, start: int) -> tuple[int, int]:
    """Return the digit count and end offset of the phone number at `start`."""
    number = text[start : _scan_forward(text, start, _PHONE_CHARS)].rstrip(" ().-")
    return sum(char in _DIGITS for char in number), start + len(number)


def _parse_phone(text: str, at: int, after: int, floor: int) -> _ParseResult | None:
    if text[after : after + 1] not in _DIGITS:
        return None
    n_digits, end = _scan_phone_digits(text, after)
    return _ParseResult(at, end, 9 <= n_digits <= 15)


def _parse_local_phone(
    text: str, at: int, after: int, floor: int
) -> _ParseResult | None:
    if (start := _find_value_start(text, at, after)) is None:
        return None
    n_digits, end = _scan_phone_digits(text, start)
    return _ParseResult(start, end, 7 <= n_digits <= 15)


def _parse_ipv6(text: str, at: int, after: int, floor: int) -> _ParseResult:
    start = _scan_backward(text, at, floor, _IPV6_CHARS)
    end = _scan_forward(text, after, _IPV6_CHARS)
    address = text[start:end].rstrip(".")
    is_delimited = (
        not text[max(start - 1, 0) : start].isalnum()
        and not text[end : end + 1].isalnum()
    )
    try:
        # Matches with fewer than three groups, such as `a::b`, are more likely to be source code.
        is_valid = (
            is_delimited
            and bool(ipaddress.IPv6Address(address))
            and sum(map(bool, address.split(":"))) >= 3
        )
    except ValueError:
        is_valid = False
    return _ParseResult(start, start + len(address), is_valid)


def _parse_login_url(text: str, at: int, after: int, floor: int) -> _ParseResult:
    authority = text[after : _scan_forward(text, after, _AUTHORITY_CHARS)].rstrip(".:!")
    userinfo, _, host = authority.rpartition("@")
    return _ParseResult(at, after + len(authority), bool(userinfo and host))


def _parse_street_address(
    text: str, at: int, after: int, floor: int
) -> _ParseResult | None:
    """Parse a house number and up to three capitalised words preceding a suffix such as `Street`."""
    if not text[at + 1].isupper() or text[after : after + 1].isalnum():
        return None
    end = at
    for n_words in range(4):
        start = _scan_backward(text, end, floor, _ALPHANUMERIC)
        word = text[start:end]
        if n_words and word.isdigit():
            return _ParseResult(start, after, len(word) <= 5)
        if not word.istitle() or start <= floor or text[start - 1] != " ":
            break
        end = start - 1
    return None


def _parse_iban(text: str, at: int, after: int, floor: int) -> _ParseResult | None:
    if (start := _find_value_start(text, at, after)) is None:
        return None
    groups, _ = _scan_groups(text, start, _ALPHANUMERIC, " ", most=9)
    # Trailing groups may be ordinary words, so take the longest prefix with a valid checksum.
    for n_groups in range(len(groups), 0, -1):
        iban = "".join(groups[:n_groups])
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return _ParseResult(start, start + len(iban) + n_groups - 1, True)
    return None


def _parse_account_number(
    text: str, at: int, after: int, floor: int
) -> _ParseResult | None:
    if (start := _find_value_start(text, at, after)) is None:
        return None
    groups, end = _scan_groups(text, start, _DIGITS, " -")
    return _ParseResult(
        start,
        end,
        6 <= sum(map(len, groups)) <= 20 and not text[end : end + 1].isalnum(),
    )


def _parse_ssn(text: str, at: int, after: int, floor: int) -> _ParseResult | None:
    if (start := _find_value_start(text, at, after)) is None:
        return None
    groups, end = _scan_groups(text, start, _DIGITS, " -", most=3)
    digits = "".join(groups)
    in_valid_range = (
        digits[:3] not in ("000", "666")
        and digits < "9"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )
    return _ParseResult(start, end, len(digits) == 9 and in_valid_range)


def _parse_secret(text: str, at: int, after: int, floor: int) -> _ParseResult | None:
    start = _find_value_start(text, at, after)
    if start is None or {":", "="}.isdisjoint(text[after:start]):
        return None
    value = text[start : _scan_forward(text, start, _CREDENTIAL_CHARS)].rstrip(".")
    has_digit_and_letter = any(map(str.isdigit, value)) and any(map(str.isalpha, value))
    return _ParseResult(
        start, start + len(value), len(value) >= 8 and has_digit_and_letter
    )


# Maps each PII kind to its lowercase anchors and parser. Parsers take the text, the anchor's start (`at`) and
# exclusive end (`after`), and the lower bound for backward scans (`floor`).
_PARSERS: dict[
    str, tuple[list[str], Callable[[str, int, int, int], _ParseResult | None]]
] = {
    "email": (["@"], _parse_email),
    "ip": ([f"{digit}." for digit in string.digits], _parse_ipv4),
    "card": (list(string.digits), _parse_card),
    "phone": (["+"], _parse_phone),
    "local_phone": (
        ["tel:", "tel.", "telephone", "phone", "mobile", "fax"],
        _parse_local_phone,
    ),
    "ipv6": ([":"], _parse_ipv6),
    "login_url": ([f"{scheme}://" for scheme in _SCHEMES], _parse_login_url),
    "street": (
        [" street", " avenue", " road", " lane", " drive", " boulevard"],
        _parse_street_address,
    ),
    "iban": (["iban"], _parse_iban),
    "account": (["account", "acct", "passport"], _parse_account_number),
    "ssn": (["ssn", "social security"], _parse_ssn),
    "secret": (
        ["token", "secret", "password", "passwd", "api_key", "api-key", "apikey"],
        _parse_secret,
    ),
}

KINDS = tuple(_PARSERS)
# Kinds detectable by format alone. Most others require a URL scheme or keyword.
BASE_KINDS = ("email", "ip", "card", "phone")
