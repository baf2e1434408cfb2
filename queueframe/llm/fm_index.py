"""A bidirectional FM-index over the word ids of one shard, for code that runs inside tasks.

A phrase is an interval of the sorted suffixes of the shard, and one of the same size among those of the
reversed shard. The Burrows-Wheeler transform of the first says which words stand to the left of its
occurrences, and that of the second which stand to the right. The text itself is not kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from queueframe.llm.blocks import lengths_to_offsets

# The id that ends every piece of text. No phrase reaches across it.
BOUNDARY = 0


class Intervals(NamedTuple):
    """Distinct phrases of one length: where each starts in both orders, and how often it occurs.

    Each was made by adding the word `symbol` to the phrase number `parent` of the intervals that were extended.
    """

    forward: np.ndarray
    backward: np.ndarray
    size: np.ndarray
    parent: np.ndarray
    symbol: np.ndarray

    def take(self, chosen: np.ndarray) -> Intervals:
        return Intervals(*(column[chosen] for column in self))


@dataclass
class BurrowsWheelerTransform:
    """The symbol before each suffix, in the order of the suffixes."""

    symbols: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray, depth: int) -> BurrowsWheelerTransform:
        """The text is taken as a ring. Sorting by the first `depth` symbols is enough for phrases of that length."""
        return cls(text[_build_suffix_array(text, depth) - 1].astype("<u4"))

    @classmethod
    def unpack(cls, packed: bytes, length: int) -> BurrowsWheelerTransform:
        planes = np.frombuffer(
            pa.decompress(packed, 4 * length, "zstd"), np.uint8
        ).reshape(4, length)
        return cls(np.stack(planes, axis=1).view("<u4").ravel())

    def pack(self) -> bytes:
        """The symbols compressed byte plane by byte plane, since their high bytes are mostly zero."""
        planes = np.concatenate(
            [self.symbols.view(np.uint8)[plane::4] for plane in range(4)]
        )
        return pa.compress(planes, "zstd", asbytes=True)

    def prepend(
        self, start: np.ndarray, mirror: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """One backward-search step by every word, for disjoint intervals at once.

        Gives the new intervals' starts, their starts in the mirrored order, sizes, parents and symbols.
        """
        last_to_first, first_column = self._mapping
        offsets = lengths_to_offsets(size)
        rows = np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])
        # The rows of an interval that have the same symbol map to consecutive rows: the interval of the longer phrase.
        owner = np.full(len(self.symbols), -1, np.int32)
        owner[last_to_first[rows]] = np.repeat(
            np.arange(len(size), dtype=np.int32), size
        )
        changes = (owner[1:] != owner[:-1]) | (first_column[1:] != first_column[:-1])
        edges = np.flatnonzero(np.concatenate(([True], changes, [True])))
        runs = np.flatnonzero(owner[edges[:-1]] >= 0)
        parent, runs = _sorted_pairs(owner[edges[runs]], runs)
        new_start = edges[runs]
        new_size = edges[runs + 1] - edges[runs]
        # In the mirrored order the longer phrases divide their parent's interval, smaller symbols first.
        new_mirror = (mirror - offsets[:-1])[parent] + lengths_to_offsets(new_size)[:-1]
        symbol = first_column[new_start]
        is_word = np.flatnonzero(symbol != BOUNDARY)
        return tuple(
            column[is_word]
            for column in (new_start, new_mirror, new_size, parent, symbol)
        )

    @cached_property
    def _mapping(self) -> tuple[np.ndarray, np.ndarray]:
        """For each row, the number of smaller symbols plus its rank among equal ones; and the symbols in order."""
        rows = np.arange(len(self.symbols), dtype=np.int32)
        first_column, origins = _sorted_pairs(self.symbols, rows)
        last_to_first = np.empty_like(rows)
        last_to_first[origins] = rows
        return last_to_first, first_column.astype(np.int32)


@dataclass(frozen=True)
class FmIndex:
    """The transforms of a shard and of its reverse."""

    forward: BurrowsWheelerTransform
    backward: BurrowsWheelerTransform

    @classmethod
    def of(cls, text: np.ndarray, depth: int) -> FmIndex:
        """Index word ids that end with a `BOUNDARY`, for phrases of up to `depth` words."""
        return cls(
            BurrowsWheelerTransform.of(text, depth),
            BurrowsWheelerTransform.of(text[::-1], depth),
        )

    def words(self) -> Intervals:
        """The phrases of one word."""
        sizes = np.bincount(self.forward.symbols)
        symbol = np.flatnonzero(sizes)[1:]
        start = lengths_to_offsets(sizes)[symbol]
        return Intervals(start, start, sizes[symbol], np.zeros_like(symbol), symbol)

    def extend_left(self, phrases: Intervals) -> Intervals:
        """Every phrase that consists of a word and one of `phrases`."""
        return Intervals(
            *self.forward.prepend(phrases.forward, phrases.backward, phrases.size)
        )

    def extend_right(self, phrases: Intervals) -> Intervals:
        """Every phrase that consists of one of `phrases` and a word."""
        backward, forward, *rest = self.backward.prepend(
            phrases.backward, phrases.forward, phrases.size
        )
        return Intervals(forward, backward, *rest)

    def extend_both(self, phrases: Intervals) -> Intervals:
        """Those extensions of `phrases` to the right that also extend one of them to the left."""
        from_left = np.zeros(len(self.forward.symbols), bool)
        from_left[self.extend_left(phrases).forward] = True
        longer = self.extend_right(phrases)
        return longer.take(np.flatnonzero(from_left[longer.forward]))


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The positions of a ring, sorted by at least `depth` symbols. Each pass sorts by as many ranks as fit 63 bits."""
    rank, known = text.astype(np.int64), 1
    while True:
        bits = max(int(rank.max()).bit_length(), 1)
        shifts = range(0, depth, known)[: 63 // bits]
        key = np.zeros(len(text), np.int64)
        for shift in shifts:
            key <<= bits
            key |= np.roll(rank, -shift)
        order = np.argsort(key)
        known = known * len(shifts)
        if known >= depth:
            return order
        rank[order] = lengths_to_offsets(np.diff(key[order]) != 0)


def _sorted_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = major.astype(np.int64) << 32 | minor
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF
