"""A tokenizer compiled into a deterministic finite-state transducer that emits token counts.

Each state combines the pre-tokenizer state with the byte-pair encoding (BPE) state. Each input
character triggers one transition and emits a token count delta, which is negative when the
character allows earlier tokens to merge. The state space is finite but too large to enumerate,
so transitions are compiled lazily on first use.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from queueframe.llm.blocks import HASH_MULTIPLIER

# Pre-tokenization for the supported tokenizers: English contractions, letter runs, single digits and symbol runs.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
START_STATE = 0

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPACE = "space"
_LETTER = "letter"
_DIGIT = "digit"
_MARK = "mark"
_END_SYMBOL = 256
_NO_TOKEN = -1
_CHAR_BITS = 21
# Trie nodes with at most this many completions are checked exhaustively so that equivalent states can be merged.
_SMALL_TOKEN_SET_SIZE = 48

# A partially matched token: (trie node, previous token, token count at its start minus the current count).
EncodingCandidate = tuple[int, int, int]
_INITIAL_CANDIDATES: tuple[EncodingCandidate, ...] = ((0, _NO_TOKEN, 0),)


class BytePairEncoder:
    """Incremental byte-pair encoder that consumes one byte at a time.

    A token sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding (Berglund and
    van der Merwe, 2023). Exactly one token ending at each byte is therefore compatible with its predecessor.
    """

    def __init__(self, merges: Sequence[Sequence[str]]) -> None:
        # Token ids follow merge order. The end-of-word marker is a symbol whose merges are applied first.
        base_vocab = [*_byte_to_unicode_table(), WORD_END]
        token_ids = {name: token for token, name in enumerate(base_vocab)}
        token_symbols: list[tuple[int, ...] | None] = [
            (token,) for token in range(len(base_vocab))
        ]
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for first, second in [*((name, WORD_END) for name in base_vocab[:-1]), *merges]:
            if first + second in token_ids:
                raise ValueError(f"Two merges make the token {first + second!r}")
            left, right = token_ids[first], token_ids[second]
            reachable = (
                token_symbols[left]
                and token_symbols[right]
                and self._stay_apart(left, right, len(token_symbols))
            )
            token_ids[first + second] = self._merged[left, right] = len(token_symbols)
            self._parts[len(token_symbols)] = left, right
            token_symbols.append(
                token_symbols[left] + token_symbols[right] if reachable else None
            )

        self._child: dict[tuple[int, int], int] = {}
        self._token_at: dict[int, int] = {}
        self._below: list[list[int]] = [[]]
        for token, symbols in enumerate(token_symbols):
            node = 0
            for symbol in symbols or ():
                self._below[node].append(token)
                node = self._child.setdefault((node, symbol), len(self._below))
                if node == len(self._below):
                    self._below.append([])
            self._token_at[node] = token
        self.forget()

    def forget(self) -> None:
        """Clear the token equivalence caches."""
        self._stand_in: dict[tuple[int, int], int | None] = {}
        self._by_future: dict[tuple[int, tuple[bool, ...]], int] = {}

    def read(
        self, candidates: tuple[EncodingCandidate, ...], symbol: int
    ) -> tuple[tuple[EncodingCandidate, ...], int]:
        """Consume one symbol and return the updated candidates and the token count delta."""
        active = []
        for parent, prev_token, count in candidates:
            if (node := self._child.get((parent, symbol))) is None:
                continue
            if node in self._token_at and self._stay_apart(
                prev_token, self._token_at[node]
            ):
                last_token, delta = self._token_at[node], count + 1
            if (
                self._below[node]
                and (canonical_token := self._equivalent(node, prev_token)) is not None
            ):
                active.append((node, canonical_token, count))
        if symbol == _END_SYMBOL:
            return _INITIAL_CANDIDATES, delta
        return (
            *((node, prev_token, count - delta) for node, prev_token, count in active),
            (0, last_token, 0),
        ), delta

    def _equivalent(self, node: int, prev_token: int) -> int | None:
        """Return a canonical token allowing the same completions of `node` as `prev_token`, or None if it allows none."""
        if len(self._below[node]) > _SMALL_TOKEN_SET_SIZE:
            return prev_token
        if (node, prev_token) not in self._stand_in:
            mask = tuple(
                self._stay_apart(prev_token, token) for token in self._below[node]
            )
            self._stand_in[node, prev_token] = (
                self._by_future.setdefault((node, mask), prev_token)
                if any(mask)
                else None
            )
        return self._stand_in[node, prev_token]

    def _stay_apart(
        self, left: int, right: int, rank_limit: float = float("inf")
    ) -> bool:
        """Check that no merge ranked below `rank_limit` crosses the token boundary, undoing merges in reverse order."""
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left == _NO_TOKEN or max(left, right) <= _END_SYMBOL:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Merges of equal rank apply left to right, so one across the boundary takes precedence.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class CountingTransducer:
    """Token-counting transducer over NFC text, with transitions stored in a hash table for vectorized lookup."""

    def __init__(
        self, merges: Sequence[Sequence[str]], max_transitions: int = 1_000_000
    ) -> None:
        self._pairs = BytePairEncoder(merges)
        self._max_transitions = max_transitions
        self._splitter = pre_tokenizers.Split(
            Regex(WORD_PATTERN), "removed", invert=True
        )
        self._lowered: dict[int, list[tuple[str, str]]] = {}
        self._reset()

    def trim(self) -> None:
        """Bound memory use by resetting the cache once it exceeds `max_transitions`. A reset invalidates state ids."""
        if self._known > self._max_transitions:
            self._reset()

    def run(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state through its column of code points. Return the final states and token count deltas."""
        deltas = np.zeros(len(states), np.int64)
        for row in code_points:
            keys = states << _CHAR_BITS | row
            slots, missing = self._find(keys)
            if len(missing):
                self._compile(np.unique(keys[missing]))
                slots, _ = self._find(keys)
            states = self._targets[slots]
            deltas += self._emitted[slots]
        return states, deltas

    def _reset(self) -> None:
        self._pairs.forget()
        self._states = [(_SPACE, _INITIAL_CANDIDATES)]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._allocate(1 << 16)

    def _allocate(self, capacity: int) -> None:
        self._known = 0
        self._keys = np.full(capacity, -1, np.int64)
        self._targets = np.zeros(capacity, np.int64)
        self._emitted = np.zeros(capacity, np.int16)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot (or insertion slot) by linear probing, and the indices of the missing keys."""
        slot_mask = len(self._keys) - 1
        slots = (
            keys.view(np.uint64) * HASH_MULTIPLIER
            >> np.uint64(64 - slot_mask.bit_length())
        ).view(np.int64)
        mismatched = probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
            slots[probing] = slots[probing] + 1 & slot_mask
        return slots, mismatched[self._keys[slots[mismatched]] < 0]

    def _compile(self, keys: np.ndarray) -> None:
        targets, deltas = np.array(
            [self._transition(*divmod(key, 1 << _CHAR_BITS)) for key in keys.tolist()]
        ).T
        if 3 * (self._known + len(keys)) > len(self._keys):
            occupied = self._keys >= 0
            keys = np.concatenate((self._keys[occupied], keys))
            targets = np.concatenate((self._targets[occupied], targets))
            deltas = np.concatenate((self._emitted[occupied], deltas))
            self._allocate(1 << (3 * len(keys)).bit_length())
        self._known += len(keys)
        while len(keys):
            slots, _ = self._find(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._targets[slots[inserted]], self._emitted[slots[inserted]] = (
                targets[inserted],
                deltas[inserted],
            )
            keys, targets, deltas = (
                keys[~inserted],
                targets[~inserted],
                deltas[~inserted],
            )

    def _transition(self, state: int, code_point: int) -> tuple[int, int]:
        mode, candidates = self._states[state]
        total_delta = 0
        for char, char_class in self._lower(code_point):
            mode, symbols = _pretokenize_step(mode, char, char_class)
            for symbol in symbols:
                candidates, delta = self._pairs.read(candidates, symbol)
                total_delta += delta
        target = self._numbers.setdefault((mode, candidates), len(self._states))
        if target == len(self._states):
            self._states.append((mode, candidates))
        return target, total_delta

    def _lower(self, code_point: int) -> list[tuple[str, str]]:
        """Lowercase and classify a code point using the tokenizer library's own Unicode tables."""
        if code_point not in self._lowered:
            lowered = normalizers.Lowercase().normalize_str(chr(code_point))
            # Infer the character class from the word count when the character is doubled between two letters.
            splits = [
                self._splitter.pre_tokenize_str(f"a{char}{char}a") for char in lowered
            ]
            char_classes = [
                {1: _LETTER, 2: _SPACE, 3: _MARK, 4: _DIGIT}[len(words)]
                for words in splits
            ]
            self._lowered[code_point] = list(zip(lowered, char_classes, strict=True))
        return self._lowered[code_point]


def _pretokenize_step(mode: str, char: str, char_class: str) -> tuple[str, list[int]]:
    """Advance `WORD_PATTERN` by one character. Return the next mode and any finalized bytes and end-of-word symbols.

    The mode is either the character class of the current word or the buffered prefix of a possible contraction.
    """
    if mode.startswith("'"):
        if mode + char in _CONTRACTIONS:
            return _SPACE, [*(mode + char).encode(), _END_SYMBOL]
        if any(contraction.startswith(mode + char) for contraction in _CONTRACTIONS):
            return mode + char, []
        flushed = [ord("'")] if mode == "'" else [ord("'"), _END_SYMBOL, ord(mode[1])]
        mode, symbols = _pretokenize_step(
            _MARK if mode == "'" else _LETTER, char, char_class
        )
        return mode, flushed + symbols
    if char_class == mode != _SPACE:
        return mode, [*char.encode()]
    word_end = [] if mode == _SPACE else [_END_SYMBOL]
    if char_class == _SPACE or char == "'":
        return (_SPACE if char_class == _SPACE else char), word_end
    if char_class == _DIGIT:
        return _SPACE, [*word_end, *char.encode(), _END_SYMBOL]
    return char_class, [*word_end, *char.encode()]


def _byte_to_unicode_table() -> list[str]:
    """Return the byte mapping used in tokenizer files: printable bytes map to themselves, the rest to U+0100 onward."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]
