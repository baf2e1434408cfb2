"""Near-duplicate detection using SimHash fingerprints and pivot-based candidate pruning.

Hamming distances are computed from each distinct fingerprint to a fixed set of pivots. By the triangle
inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their own
distance. Candidate pairs are pruned by the largest such bound, and only the remaining pairs are verified.

To distribute the work, fingerprints are bucketed by blocks of bits. With `max_distance + 1` blocks, any pair
within `max_distance` matches on at least one block. Oversized buckets are split recursively on the bits that
vary within them, which keeps buckets small without losing edges. Before splitting, fingerprints already known
to be connected get the same component label. Only pairs with different labels are compared and single-label
buckets are skipped, which avoids redundant edges in dense clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from queueframe.llm.blocks import map_text_blocks, to_python_strings
from queueframe.llm.components import connected_components
from queueframe.llm.corpus import DOC_KEY, join_on_doc_key, key_columns
from queueframe.plans.lookups import salted_join
from queueframe.storage.workspace import materialize, materialize_counted

BITS = 64
SEED = 42
N_PIVOTS = 32

_BUCKET_COLUMNS = ("agreed", "value")
_SHINGLE_BATCH_SIZE = 1 << 16


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of the `text` column as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 hash
    of more than half of the shingles, including duplicates. Text shorter than a shingle counts as one shingle.
    Null text and text with no words have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> dict[str, list[int]]:
        return {
            "bits": [
                _fingerprint(text, shingle_words)
                for text in to_python_strings(texts.cast(pa.binary()))
            ]
        }

    return map_text_blocks(fingerprint_batch, {"bits": pa.int64()}).bits


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id` and `leads` for each row of `docs`.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`. `component_id` is the
    group's smallest `doc_id`, and is null only if all its ids are null. `leads` flags the rows with that id, breaking
    ties by the smallest text hash. Texts with no words are grouped like any other.
    `max_bucket` caps how many fingerprints are compared together and does not affect the result.
    Empty input returns no rows.
    """
    hashed_df = docs.select(
        *key_columns(), fingerprint(shingle_words).alias("fingerprint")
    )
    # Salt on a unique row id to spread duplicates across tasks, since they may also share a `doc_id`.
    hashed_df, n_rows = materialize_counted(
        hashed_df.withColumn("number", F.monotonically_increasing_id())
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), *DOC_KEY)
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    labels_df = connected_components(
        link_similar_fingerprints(distinct_df, max_distance, max_bucket)
    )
    labelled_df = materialize(
        distinct_df.join(
            labels_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    leaders_df = materialize(
        labelled_df.groupBy("label").agg(F.min("leader").alias("group_leader"))
    )
    grouped_df = salted_join(
        labelled_df, leaders_df, ["label"], "fingerprint", count=n_rows
    )
    lookup_df = distinct_df.join(
        grouped_df.select("fingerprint", "group_leader"), "fingerprint", "left"
    )
    lookup_df = materialize(
        lookup_df.select(
            "fingerprint", F.coalesce("group_leader", "leader").alias("leader")
        )
    )
    return salted_join(
        hashed_df, lookup_df, ["fingerprint"], "number", count=n_rows
    ).select(
        *DOC_KEY,
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("leads"),
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one unchanged row per `near_duplicate_groups` group.

    The row with the smallest id is kept. Ties on id and text are broken by the JSON sort order of the other columns.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    dup_keys_df = materialize(
        groups_df.groupBy(*DOC_KEY, "leads")
        .count()
        .filter("NOT leads OR count > 1")
        .drop("count")
    )
    unique_df = join_on_doc_key(docs, dup_keys_df.select(*DOC_KEY), "left_anti")
    tied_keys_df = dup_keys_df.filter("leads").select(*DOC_KEY)
    if tied_keys_df.isEmpty():
        return unique_df
    tied_df = join_on_doc_key(docs, tied_keys_df, "left_semi").select(
        *key_columns(), F.struct("*").alias("row")
    )
    first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text")))
    return unique_df.union(
        tied_df.groupBy(*DOC_KEY).agg(first_row.alias("row")).select("row.*")
    )


def link_similar_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return edges (`a`, `b`) that give distinct fingerprints the same components as all pairs within `max_distance`.

    Each sweep links a label only to its component root, so there are only a few edges per fingerprint.
    """
    if not 0 <= max_distance < BITS or max_bucket < 2**max_distance:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, and max_bucket at least 2 ** max_distance"
        )
    masks = [
        _to_signed(sum(1 << int(bit) for bit in block))
        for block in np.array_split(range(BITS), max_distance + 1)
    ]
    df = fingerprints_df.selectExpr(
        "fingerprint", "fingerprint AS label", "0L AS agreed"
    )
    df = _explode_into_buckets(df, F.lit(masks).cast("array<bigint>"))
    oversized_df, n_oversized = materialize_counted(
        _find_oversized_buckets(df, max_bucket)
    )
    if not n_oversized:
        return _sweep_buckets(df, max_distance, max_bucket)

    # Sweeping oversized buckets in slices misses some pairs, but connects most of a dense cluster.
    pending_df = materialize(df.join(oversized_df, list(_BUCKET_COLUMNS), "left_semi"))
    initial_edges_df = _sweep_buckets(
        df.join(oversized_df, list(_BUCKET_COLUMNS), "left_anti"),
        max_distance,
        max_bucket,
    )
    initial_edges_df = initial_edges_df.union(
        _sweep_buckets(pending_df, max_distance, max_bucket, in_slices=True)
    )
    labels_df = materialize(connected_components(initial_edges_df))
    edge_dfs = [labels_df.filter("node != label").toDF("a", "b")]
    labelled_df = pending_df.drop("label").join(
        labels_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    pending_df = labelled_df.withColumn("label", F.coalesce("label", "fingerprint"))
    while n_oversized:
        pending_df = materialize(pending_df)
        masks_df = materialize(_partition_bits(pending_df, max_distance + 1))
        df = materialize(
            _explode_into_buckets(
                pending_df.join(masks_df, list(_BUCKET_COLUMNS)), F.col("blocks")
            )
        )
        oversized_df, n_oversized = materialize_counted(
            _find_oversized_buckets(df, max_bucket)
        )
        edge_dfs.append(
            _sweep_buckets(
                df.join(oversized_df, list(_BUCKET_COLUMNS), "left_anti"),
                max_distance,
                max_bucket,
            )
        )
        pending_df = df.join(
            oversized_df, list(_BUCKET_COLUMNS), "left_semi"
        ).distinct()
    return reduce(DataFrame.union, edge_dfs).distinct()


def pivots() -> list[int]:
    """Return Hadamard matrix rows as pivots. Any two differ in half their bits, so no pivot distance is redundant."""
    rows = range(0, BITS, BITS // N_PIVOTS)
    return [
        _to_signed(sum((row & bit).bit_count() % 2 << bit for bit in range(BITS)))
        for row in rows
    ]


def _to_signed(bits: int) -> int:
    return (bits + 2 ** (BITS - 1)) % 2**BITS - 2 ** (BITS - 1)


def _explode_into_buckets(df: DataFrame, masks: Column) -> DataFrame:
    """Emit each row once per block mask, extending its bucket key with the fingerprint bits in that block."""
    exploded_df = df.withColumn("block", F.explode(masks)).withColumn(
        "agreed", F.expr("agreed | block")
    )
    return exploded_df.selectExpr(
        "fingerprint", "label", "agreed", "fingerprint & agreed AS value"
    )


def _find_oversized_buckets(df: DataFrame, max_bucket: int) -> DataFrame:
    return (
        df.groupBy(*_BUCKET_COLUMNS)
        .count()
        .filter(F.col("count") > max_bucket)
        .drop("count")
    )


def _partition_bits(df: DataFrame, n_blocks: int) -> DataFrame:
    """For each bucket with multiple labels, partition all bits into masks (`blocks`) of roughly equal selectivity."""
    bit_counts = F.array(
        *(F.expr(f"sum(bit_get(fingerprint, {bit}))") for bit in range(BITS))
    ).alias("ones")
    has_multiple_labels = F.expr("min(label) < max(label) AS is_open")
    stats_df = df.groupBy(*_BUCKET_COLUMNS).agg(
        bit_counts, F.count("*").alias("size"), has_multiple_labels
    )
    ranked_bits = "array_sort(transform(ones, (n, bit) -> struct(abs(size - 2 * n), bit AS bit))).bit AS bits"
    # Assign bits to blocks in snake order (alternating forwards and backwards), most balanced bits first.
    block_index = (
        f"least(rank % {2 * n_blocks}, {2 * n_blocks - 1} - rank % {2 * n_blocks})"
    )
    block_bits = f"transform(bits, (bit, rank) -> IF({block_index} = number, shiftleft(1L, bit), 0L))"
    masks = f"transform(sequence(0, {n_blocks - 1}), number -> aggregate({block_bits}, 0L, (block, bit) -> block | bit))"
    return (
        stats_df.filter("is_open")
        .selectExpr(*_BUCKET_COLUMNS, ranked_bits)
        .selectExpr(*_BUCKET_COLUMNS, f"{masks} AS blocks")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _sweep_buckets(
    df: DataFrame, max_distance: int, max_bucket: int, in_slices: bool = False
) -> DataFrame:
    """Return edges connecting the labels of similar fingerprints within each bucket, or each `max_bucket`-row slice."""
    pivot_bits = np.array(pivots(), np.int64)

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A bucket may span batches, so carry the last bucket's rows over and sweep them again with the next batch.
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            mask, value, bits, label = (
                rows[name].to_numpy()
                for name in (*_BUCKET_COLUMNS, "fingerprint", "label")
            )
            is_bucket_start = np.concatenate(
                ([True], (mask[1:] != mask[:-1]) | (value[1:] != value[:-1]))
            )
            indices = np.arange(len(rows))
            bucket_ids = np.cumsum(
                (indices - np.maximum.accumulate(indices * is_bucket_start))
                % max_bucket
                == 0
            )
            distances = np.bitwise_count(
                (bits[:, None] ^ pivot_bits).view(np.uint64)
            ).view(np.int8)
            order = np.lexsort((distances[:, 0], bucket_ids))
            labels, label_ids = np.unique(label[order], return_inverse=True)
            pairs = _find_close_pairs(
                bucket_ids,
                label_ids,
                distances[order],
                bits[order].view(np.uint64),
                max_distance,
            )
            roots = labels[_find_component_roots(len(labels), *label_ids[pairs])]
            yield pa.record_batch(
                {"a": roots[roots != labels], "b": labels[roots != labels]}
            )
            carryover = [rows.slice(np.searchsorted(bucket_ids, bucket_ids[-1]))]

    shuffled_df = (
        df.repartitionByRange(*_BUCKET_COLUMNS, "fingerprint")
        if in_slices
        else df.repartition(*_BUCKET_COLUMNS)
    )
    return shuffled_df.sortWithinPartitions(*_BUCKET_COLUMNS, "fingerprint").mapInArrow(
        sweep_partition, "a bigint, b bigint"
    )


def _find_close_pairs(
    bucket_ids: np.ndarray,
    label_ids: np.ndarray,
    distances: np.ndarray,
    bits: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return index pairs of rows in the same bucket that have different labels and are within `max_distance`.

    Rows must be sorted by bucket, then by distance to the first pivot.
    """
    sort_keys = bucket_ids * (BITS + max_distance + 1) + distances[:, 0]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")
    indices = np.arange(len(sort_keys))
    pairs = [np.zeros((2, 0), np.int64)]
    for offset in range(1, len(sort_keys)):
        indices = indices[indices + offset < window_ends[indices]]
        if not len(indices):
            break
        cross_label = indices[label_ids[indices] != label_ids[indices + offset]]
        candidates = cross_label[
            np.abs(distances[cross_label] - distances[cross_label + offset]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        pairs.append(np.stack((matches, matches + offset)))
    return np.hstack(pairs)


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given the edges (`src`, `dst`)."""
    parents = np.arange(n_nodes)
    while (is_unmerged := parents[src] != parents[dst]).any():
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents
