"""Joins for skewed data, where one key, such as a busy topic, may account for most of the rows.

Small lookup tables are broadcast. Otherwise hot keys are salted, and their lookup rows are replicated for
each salt value. Unlike adaptive query execution (AQE) skew handling, this also works between two
aggregations and with AQE disabled. The choice of strategy never affects the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from queueframe.plans.running import DEFAULT_LARGE_GROUP_ROWS, LARGE_GROUP_SETTING
from queueframe.storage.workspace import materialize_counted

BROADCAST_SETTING = "spark.queueframe.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20

# Maximum number of hot key hashes to broadcast. Any other key has less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 100_000
# Expected number of sampled rows for a key that exactly fills one salt bucket.
_SAMPLE_HITS = 100
_FIELD_BYTES = 16


class LookupTable:
    """A reusable lookup table joined on `keys`. Its size is estimated once, so it must not change afterwards."""

    def __init__(self, table: DataFrame, *keys: str) -> None:
        self._table, self._keys = table, list(keys)
        (size_bytes,) = table.select(
            F.sum(sum(map(_estimate_field_bytes, table.schema)))
        ).first()
        self.is_small = (size_bytes or 0) <= int(
            table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )

    def join(self, df: DataFrame, salt_by: str, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table. See `salted_join` for the arguments."""
        if self.is_small:
            return df.join(F.broadcast(self._table), self._keys, how)
        return salted_join(df, self._table, self._keys, salt_by, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    count: int | None = None,
) -> DataFrame:
    """Run an `inner`, `left`, `left_semi` or `left_anti` join, salting the hot keys of `df`, including null.

    The salt is a hash of the `salt_by` column, such as an id, so it is deterministic across task retries. Finding
    hot keys takes an extra scan of `df`, which is skipped if its row `count` is given and too small to have any.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would show that the table's rows are repeated")
    rows_per_bucket = int(
        df.sparkSession.conf.get(LARGE_GROUP_SETTING, str(DEFAULT_LARGE_GROUP_ROWS))
    )
    if count is not None and count <= rows_per_bucket:
        return df.join(table, list(keys), how)
    # Cast first, because equal values of different numeric types hash differently.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    hot_keys, hot_key_count = materialize_counted(
        _find_hot_keys(df.select(key_hash.alias("_hot")), rows_per_bucket)
    )
    if not hot_key_count:
        return df.join(table, list(keys), how)

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        flagged = side.join(F.broadcast(hot_keys), key_hash == F.col("_hot"), "left")
        return flagged.withColumn("_slice", salt).drop(*hot_keys.columns)

    num_buckets = F.coalesce("_slices", F.lit(1))
    salted = with_salt(df, F.pmod(F.xxhash64(salt_by), num_buckets))
    replicated = with_salt(table, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")


def _find_hot_keys(key_hashes: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Sample the key hashes and return those that need multiple salt buckets, with the bucket count in `_slices`."""
    fraction = min(_SAMPLE_HITS / rows_per_bucket, 1.0)
    num_buckets = F.ceil(F.count("*") / (fraction * rows_per_bucket)).alias("_slices")
    estimates = key_hashes.sample(fraction, seed=0).groupBy("_hot").agg(num_buckets)
    return (
        estimates.filter("_slices > 1").orderBy(F.desc("_slices")).limit(_MAX_HOT_KEYS)
    )


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate the in-memory size of a field's value in bytes."""
    value = F.col(f"`{field.name}`")
    fixed_bytes = F.lit(_FIELD_BYTES).cast("bigint")
    if isinstance(field.dataType, ArrayType | MapType | StructType | VariantType):
        value = F.to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return fixed_bytes
    return fixed_bytes + F.coalesce(F.octet_length(value), F.lit(0))
