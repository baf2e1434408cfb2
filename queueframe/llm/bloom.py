"""A Bloom filter over 64-bit keys, built with Spark and used to prefilter data inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.llm.blocks import mix_bits

# 32 MiB. A more saturated filter has more false positives, but never false negatives.
MAX_BITS = 1 << 28

_MIN_BITS = 1 << 16
_NUM_HASHES = 32
_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter backed by `bits`, a byte-packed bit array whose size is a power of two."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, max_bits: int = MAX_BITS) -> BloomFilter:
        """Build a filter from a single-column DataFrame of `n_keys` integers. Its size is capped at `max_bits`."""
        n_bits = min(
            max(1 << (n_keys * _NUM_HASHES).bit_length(), _MIN_BITS),
            1 << max_bits.bit_length() - 1,
        )

        def hash_to_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = mix_bits(batch[0].to_numpy().view(np.uint64))
                yield from (
                    pa.record_batch({"bit": _bit_positions(hashes, probe, n_bits)})
                    for probe in range(_PROBES)
                )

        nonzero_words = (
            keys.mapInArrow(hash_to_bits, "bit bigint")
            .groupBy(F.shiftright("bit", 6).cast("int").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, "<i8")
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint8))

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that the filter might contain."""
        indices = np.arange(len(keys))
        hashes = mix_bits(keys.view(np.uint64))
        for probe in range(_PROBES):
            bit = _bit_positions(hashes, probe, 8 * len(self.bits))
            present = np.flatnonzero(
                self.bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1
            )
            indices = indices[present]
            hashes = hashes[present]
        return indices


def _bit_positions(hashes: np.ndarray, probe: int, n_bits: int) -> np.ndarray:
    return ((hashes >> 32) + probe * (hashes | 1)).view(np.int64) & n_bits - 1
