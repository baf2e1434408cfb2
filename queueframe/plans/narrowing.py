"""Prefilter a large table to reduce the shuffle when joining it to a small set of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 8-byte key hashes to broadcast.
BROADCAST_KEYS = 2_000_000


def prefilter_by_keys(
    df: DataFrame, key: str, wanted: DataFrame, count: int | None = None
) -> DataFrame:
    """Return a superset of the rows whose `key` is in `wanted`, a single-column DataFrame with `count` rows.

    If there are too many keys to broadcast, `df` is returned unfiltered. Either way the caller must still join.
    """
    if (wanted.count() if count is None else count) > BROADCAST_KEYS:
        return df
    # Cast first, because equal values of different numeric types hash differently.
    cast_key = F.col(wanted.columns[0]).cast(df.schema[key].dataType)
    key_hashes = F.broadcast(wanted.select(F.xxhash64(cast_key).alias("_wanted")))
    return df.join(key_hashes, F.xxhash64(key) == F.col("_wanted"), "left_semi")
