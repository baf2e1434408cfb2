"""Executor-side helpers for processing blocks of whole texts as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 2048

# An odd number with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitized_text() -> Column:
    """Return the `text` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def block_bounds(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of at most `block_bytes` bytes and `BLOCK_ROWS` rows. An oversized text gets its own block."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + block_bytes, side="right"))
            - 1
        )
        stop = min(max(max_stop, start + 1), start + BLOCK_ROWS)
        yield slice(start, stop)
        start = stop


def map_text_blocks(
    block_fn: Callable[[pa.Array], Mapping[str, object]],
    fields: Mapping[str, pa.DataType],
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Compute a struct column from `text` with an Arrow UDF. `block_fn` returns each field's values for a block."""
    struct_type = pa.struct(fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = (
            block_fn(texts[bounds]) for bounds in block_bounds(texts, block_bytes)
        )
        structs = [
            pa.StructArray.from_arrays(
                [pa.array(values[name], dtype) for name, dtype in fields.items()],
                list(fields),
            )
            for values in results
        ]
        return pa.concat_arrays([pa.array([], struct_type), *structs])

    return F.arrow_udf(process_batch, from_arrow_type(struct_type))(sanitized_text())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_python_strings(texts: pa.Array) -> np.ndarray:
    """Convert an Arrow array of texts to a NumPy array of Python objects."""
    return texts.to_numpy(zero_copy_only=False)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across tasks."""
    return np.fromiter(
        map(xxh64_intdigest, to_python_strings(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to uint64 values, so that every output bit depends on all input bits."""
    values = (values ^ values >> 32) * HASH_MULTIPLIER
    values = (values ^ values >> 29) * HASH_MULTIPLIER
    return values ^ values >> 32


class TextSegments(NamedTuple):
    """A block's words or lines in order, dictionary-encoded. `owner` indexes the texts and `ids` indexes `distinct`."""

    owner: np.ndarray
    ids: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, lists: pa.ListArray) -> TextSegments:
        encoded = lists.flatten().dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(lists)), pc.list_value_length(lists).to_numpy()
        )
        return cls(
            text_indices,
            encoded.indices.to_numpy().astype(np.int64),
            encoded.dictionary,
        )

    def without_empty(self, normalized: pa.Array) -> TextSegments:
        """Drop segments whose normalized form is empty. `normalized` has one entry per distinct segment."""
        non_empty = (pc.binary_length(normalized).to_numpy() > 0)[self.ids]
        return TextSegments(self.owner[non_empty], self.ids[non_empty], self.distinct)


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = TextSegments.of(pc.ascii_split_whitespace(texts))
    return tokens.without_empty(tokens.distinct)
