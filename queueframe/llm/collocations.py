"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

The corpus is split into shards of a few megabytes, each stored as a bidirectional FM-index over its
word ids. Extending intervals enumerates a shard's phrases and their counts, which Spark then sums.

A phrase can be globally frequent without occurring twice in any shard, so shards cannot prune on local
counts. Instead, each pass adds one word and extends only the globally frequent phrases, which are
broadcast to the shards as a Bloom filter. The filter has no false negatives. Counts are aggregated by
phrase hash, and each frequent phrase is finally decoded to text by a single shard that contains it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from queueframe.llm.blocks import (
    HASH_MULTIPLIER,
    block_bounds,
    mix_bits,
    sanitized_text,
    to_python_strings,
    split_words,
)
from queueframe.llm.bloom import MAX_BITS, BloomFilter
from queueframe.llm.fm_index import (
    BOUNDARY,
    FmIndex,
    Intervals,
    BurrowsWheelerTransform,
)
from queueframe.plans.lookups import LookupTable, salted_join
from queueframe.plans.unions import union_all
from queueframe.storage.workspace import materialize, materialize_counted
from queueframe.tasks import broadcast

UNKNOWN_LANGUAGE = "und"
SEGMENT_DELIMITERS = r"[.,;:!?\x0A-\x0D]"
SHARD_BYTES = 4 << 20

# Word id i maps to `words[i - 1]` in language `langs[word_langs[i - 1]]`.
_SHARD_SCHEMA = (
    "length bigint, forward binary, backward binary, words binary, word_langs binary, "
    "langs array<string>, lang_words array<bigint>"
)
# Each shard is one large row, so the Parquet writer must check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
# Approximate upper bound on phrases per bucket. One hash picks the bucket; a second, 64-bit hash is the key within it.
_WORDS_PER_BUCKET = 2_000_000
_RANKING_PARTITIONS = 256


@dataclass(frozen=True)
class CorpusIndex:
    """A sharded corpus index. `shards` has one row per shard, and `totals` has the word count `n` per `lang`."""

    shards: DataFrame
    totals: DataFrame
    max_words: int


def index_corpus(
    docs: DataFrame, max_words: int = 5, shard_bytes: int = SHARD_BYTES
) -> CorpusIndex:
    """Index the full `text` of every row for phrases of up to `max_words` words, without shuffling any text.

    Texts are ASCII-lowercased, split into segments on `SEGMENT_DELIMITERS`, then into words on spaces and tabs.
    Each `lang` has its own vocabulary; a null `lang` becomes `und`. Null and empty texts add nothing, duplicate rows
    are each counted, and other columns are ignored. A text longer than `shard_bytes` gets its own shard.
    """
    if max_words < 1:
        raise ValueError("A phrase has at least one word")

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _index_shard(batch[bounds], max_words)
                for bounds in block_bounds(batch["text"], shard_bytes)
            )

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), sanitized_text().alias("text"))
    with_ids = texts.mapInArrow(build_shards, _SHARD_SCHEMA).withColumn(
        "shard", F.monotonically_increasing_id()
    )
    shards = materialize(with_ids, **_LARGE_ROW_WRITE_OPTIONS)
    shard_totals = shards.select(
        F.inline(F.arrays_zip("langs", "lang_words")).alias("lang", "n")
    )
    return CorpusIndex(
        shards,
        materialize(shard_totals.groupBy("lang").agg(F.sum("n").alias("n"))),
        max_words,
    )


def count_phrases(
    index: CorpusIndex, min_count: int = 100, filter_bits: int = MAX_BITS
) -> DataFrame:
    """Return `lang`, `phrase`, `n_words` and `count` for all words and phrases occurring at least `min_count` times.

    Occurrences may overlap but never cross a segment boundary. The probability that a phrase has a hash collision,
    which would merge its count with another's, is about 1e-13 regardless of corpus size. `filter_bits` caps the size
    of the Bloom filter broadcast for each phrase length and does not affect the results.
    """
    spark = index.shards.sparkSession
    n_words = index.totals.agg(F.sum("n")).first()[0] or 0
    search, frequent_dfs = (
        _PhraseSearch(
            max(n_words // _WORDS_PER_BUCKET, spark.sparkContext.defaultParallelism), ()
        ),
        [],
    )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        return _frequent_keys(bucket, min_count)

    for _ in range(index.max_words):
        # Shuffle each shard's keys as one packed array per bucket, which is far smaller and faster to sum than rows.
        packed = index.shards.mapInArrow(
            search.longest_keys, "bucket int, shard bigint, keys binary, counts binary"
        )
        buckets = packed.repartitionById(search.buckets, "bucket").groupBy("bucket")
        frequent, n_keys = materialize_counted(
            buckets.applyInArrow(sum_counts, "key bigint, count bigint, shard bigint")
        )
        frequent_dfs.append(frequent)
        if not n_keys:
            break
        key_filter = broadcast(
            spark, BloomFilter.of(frequent.select("key"), n_keys, filter_bits)
        )
        search = _PhraseSearch(search.buckets, (*search.filters, key_filter))

    frequent = union_all(frequent_dfs)
    decode_filter = broadcast(
        spark,
        BloomFilter.of(
            frequent.selectExpr("key ^ shard"), frequent.count(), filter_bits
        ),
    )
    schema = "lang string, phrase string, n_words int, key bigint, shard bigint"
    decoded = index.shards.mapInArrow(
        lambda batches: search.spellings(batches, decode_filter.value), schema
    )
    return materialize(
        decoded.join(frequent.hint("merge"), ["key", "shard"]).drop("key", "shard")
    )


def mine_collocations(
    index: CorpusIndex, min_count: int = 100, covered_percent: int = 100
) -> DataFrame:
    """Return phrases of two or more words that occur at least `min_count` times, with their association scores.

    For a phrase occurring `count` times among its language's `n` words, each split gives parts with `left_count` and
    `right_count`, and the exact `score` floor(1000 * count * n / (left_count * right_count)). `cut` is the split point
    with the lowest score, with ties going to the first. `left_extension` and `right_extension` are the counts of the
    most frequent one-word extension on that side, or null if none reaches `min_count`. A phrase is dropped if either
    is at least `covered_percent` percent of its own count. An empty corpus produces no rows.
    """
    counts = count_phrases(index, min_count)
    phrases = counts.filter("n_words > 1")
    splits = phrases.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    max_splits = counts.count() * (index.max_words - 1)
    # The join keys are skewed: a common word appears in many phrases, and one language may have most of the phrases.
    for side, n_words in (("left", "cut"), ("right", "cut - n_words")):
        parts = counts.selectExpr("lang", "phrase AS part", f"count AS {side}_count")
        keyed = splits.withColumn("part", _part(n_words))
        splits = materialize(
            salted_join(
                keyed, parts, ["lang", "part"], "phrase", count=max_splits
            ).drop("part")
        )
    splits = LookupTable(index.totals, "lang").join(splits, "phrase")
    score = F.expr(
        "(1000 * CAST(count AS decimal(19)) * n) DIV (CAST(left_count AS decimal(19)) * right_count)"
    )
    weakest_split = F.min(
        F.struct(score.alias("score"), "cut", "left_count", "right_count")
    )
    scored = splits.groupBy(*phrases.columns, "n").agg(weakest_split.alias("weakest"))
    scored = scored.select(*phrases.columns, "n", "weakest.*")
    for side, n_words in (("left", "1 - n_words"), ("right", "n_words - 1")):
        extensions = phrases.filter("n_words > 2").groupBy(
            "lang", _part(n_words).alias("phrase")
        )
        scored = scored.join(
            extensions.agg(F.max("count").alias(f"{side}_extension")),
            ["lang", "phrase"],
            "left",
        )
    max_extension = F.greatest("left_extension", "right_extension")
    return scored.filter(
        max_extension.isNull()
        | (100 * max_extension < covered_percent * F.col("count"))
    )


def top_collocations(collocations: DataFrame, per_language: int = 2000) -> DataFrame:
    """Return the top rows per language with a 1-based `rank`, by score descending, count descending, then phrase."""
    order = (F.desc("score"), F.desc("count"), "phrase")
    # Take the top rows of each hash partition first, so that no single task sorts an entire language.
    for keys in (
        ("lang", F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_PARTITIONS))),
        ("lang",),
    ):
        rank = (
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order))
            .cast("bigint")
        )
        collocations = collocations.withColumn("rank", rank).filter(
            F.col("rank") <= per_language
        )
    return collocations


def _part(n_words: str) -> Column:
    """Take `n_words` (a SQL expression) words from the start of `phrase`, or from the end if it is negative."""
    return F.expr(f"substring_index(phrase, ' ', {n_words})")


def _index_shard(batch: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    delimited = pc.replace_substring_regex(
        pc.ascii_lower(batch["text"]), SEGMENT_DELIMITERS, " . "
    )
    words = split_words(
        pc.binary_join_element_wise(delimited, *pa.array([".", " "], delimited.type))
    )
    is_word = words.ids != words.distinct.index(".").as_py()
    langs = batch["lang"].dictionary_encode()
    n_distinct = len(words.distinct)
    lang_ids = langs.indices.to_numpy().astype(np.int64)[words.owner[is_word]]
    vocabulary = pa.array(
        lang_ids * n_distinct + words.ids[is_word]
    ).dictionary_encode()
    word_langs, token_ids = np.divmod(vocabulary.dictionary.to_numpy(), n_distinct)
    symbols = np.full(len(is_word), BOUNDARY, np.int32)
    symbols[is_word] = vocabulary.indices.to_numpy() + 1
    index = FmIndex.of(symbols, depth)
    shard = {
        "length": len(symbols),
        "forward": index.forward.pack(),
        "backward": index.backward.pack(),
        "words": b" ".join(
            to_python_strings(words.distinct.take(token_ids).cast(pa.binary()))
        ),
        "word_langs": word_langs.astype("<u2").tobytes(),
        "langs": langs.dictionary.to_pylist(),
        "lang_words": np.bincount(lang_ids, minlength=len(langs.dictionary)),
    }
    return pa.RecordBatch.from_pylist([shard])


def _frequent_keys(bucket: pa.Table, min_count: int) -> pa.Table:
    """Sum a bucket's per-shard counts and return each frequent key with its total and one shard that contains it."""
    buffers = bucket["keys"].to_pylist()
    keys, counts = np.frombuffer(b"".join(buffers), "<i8"), np.frombuffer(
        b"".join(bucket["counts"].to_pylist()), "<i4"
    )
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sums = np.add.reduceat(counts[order], starts, dtype=np.int64)
    starts = starts[sums >= min_count]
    sums = sums[sums >= min_count]
    shard_rows = np.searchsorted(
        np.cumsum([len(buf) // keys.itemsize for buf in buffers]),
        order[starts],
        side="right",
    )
    return pa.table(
        {"key": keys[starts], "count": sums, "shard": bucket["shard"].take(shard_rows)}
    )


@dataclass(frozen=True)
class _PhraseSearch:
    """A level-wise traversal of each shard, pruned by `filters`: one filter of frequent keys per completed length."""

    buckets: int
    filters: Sequence[Broadcast]

    def longest_keys(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield phrase keys and counts, packed by bucket, for the first length that has no filter yet."""
        for shard in _iter_rows(batches):
            *_, (phrases, hashes) = self._walk(shard, len(self.filters) + 1)
            bucket = (hashes[1] % self.buckets).astype(np.min_scalar_type(self.buckets))
            order = np.argsort(bucket, kind="stable")
            bucket_ids, starts = np.unique(bucket[order], return_index=True)
            packed = {
                name: pa.array(
                    [part.tobytes() for part in np.split(values[order], starts)[1:]],
                    pa.binary(),
                )
                for name, values in (
                    ("keys", hashes[0].astype("<u8")),
                    ("counts", phrases.size.astype("<i4")),
                )
            }
            id_columns = {
                "bucket": bucket_ids.astype(np.int32),
                "shard": np.full(len(bucket_ids), shard["shard"]),
            }
            yield pa.record_batch(id_columns | packed)

    def spellings(
        self, batches: Iterator[pa.RecordBatch], decode_filter: BloomFilter
    ) -> Iterator[pa.RecordBatch]:
        """Decode to text the frequent phrases whose key XOR shard id passes `decode_filter`."""
        for shard in _iter_rows(batches):
            words = pa.array(shard["words"].split(), pa.string())
            langs = pa.array(shard["langs"], pa.string())
            ids = np.zeros((0, 1), np.int64)
            for phrases, hashes in self._walk(shard, len(self.filters)):
                ids = np.vstack((ids[:, phrases.parent], phrases.symbol - 1))
                keys = hashes[0].view(np.int64)
                selected = decode_filter.passing(keys ^ shard["shard"])
                columns = {
                    "lang": langs.take(
                        np.frombuffer(shard["word_langs"], "<u2")[ids[0, selected]]
                    ),
                    "phrase": pc.binary_join_element_wise(
                        *map(words.take, ids[:, selected]), " "
                    ),
                    "n_words": np.full(len(selected), len(ids), np.int32),
                    "key": keys[selected],
                    "shard": np.full(len(selected), shard["shard"]),
                }
                yield pa.record_batch(columns)

    def _walk(
        self, shard: dict, max_words: int
    ) -> Iterator[tuple[Intervals, np.ndarray]]:
        """Yield the candidate phrases of each length and their hashes: keys in row 0, bucketing hashes in row 1."""
        index = FmIndex(
            *(
                BurrowsWheelerTransform.unpack(shard[side], shard["length"])
                for side in ("forward", "backward")
            )
        )
        lang_hashes = mix_bits(_hash128(lang.encode() for lang in shard["langs"]))
        word_hashes = _hash128(shard["words"].split()) + lang_hashes.take(
            np.frombuffer(shard["word_langs"], "<u2"), axis=1
        )
        phrases = index.words()
        hashes = np.zeros((2, 1), np.uint64)
        for length in range(max_words):
            phrases = index.extend_both(phrases) if length else phrases
            hashes = mix_bits(
                hashes.take(phrases.parent, axis=1) * HASH_MULTIPLIER
                + word_hashes.take(phrases.symbol - 1, axis=1)
            )
            if length < len(self.filters):
                candidates = self.filters[length].value.passing(hashes[0])
                phrases = phrases.take(candidates)
                hashes = hashes.take(candidates, axis=1)
            yield phrases, hashes


def _hash128(strings: Iterable[bytes]) -> np.ndarray:
    return (
        np.frombuffer(b"".join(map(xxh3_128_digest, strings)), "<u8")
        .reshape(-1, 2)
        .T.copy()
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())
