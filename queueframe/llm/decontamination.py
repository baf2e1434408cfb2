"""Detect benchmark passages in training texts, including passages with some words substituted.

Words are lowercased and stripped of punctuation. A text overlaps a benchmark item if, in some alignment,
at least `min_matches` of `window` consecutive words match. Candidate windows are found with spaced seeds:
hashes of the words under a fixed mask that ignores some positions. The two sides are joined on seed,
and each hit is verified by comparing the surrounding words.

Windows are deduplicated on both sides before the join, so a passage costs the same however often it occurs.
Hot seeds, shared by many distinct item windows (e.g. from a common prompt), are excluded from the join.
Their windows are rehashed under every mask that ignores exactly the allowed number of mismatches. Windows
sharing such a seed are guaranteed to overlap, so one item window can represent all, bounding join fan-out.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queueframe.llm.blocks import (
    HASH_MULTIPLIER,
    TextSegments,
    block_bounds,
    hash_strings,
    lengths_to_offsets,
    sanitized_text,
)
from queueframe.llm.bloom import MAX_BITS, BloomFilter
from queueframe.llm.corpus import DOC_KEY, join_on_doc_key, key_columns
from queueframe.storage.workspace import materialize, materialize_counted
from queueframe.tasks import broadcast

log = logging.getLogger(__name__)

# Caps the Bloom filter that prunes most windows before the join. Extra false positives do not affect the results.
_MAX_FILTER_BITS = MAX_BITS
# A seed shared by more item windows than this is treated as a hot key. This does not affect the results either.
_MAX_PARTNERS = 16
# Sentinel for window positions beyond either end of a text. No word hashes to this value.
_PADDING_HASH = 0
_BATCH_ROWS = 1 << 16
_WINDOW_HASH = "xxhash64(words) AS window"


@dataclass(frozen=True)
class SeedFamily:
    """Spaced-seed masks (`#` for a hashed word, `-` for an ignored one) and the overlap they are guaranteed to detect.

    A family that could miss an overlap raises `ValueError`. An item shorter than the window is treated as a single
    window with the same fraction of mismatches allowed, rounded down; extra masks are added as needed. Items with
    fewer than `min_words` words are skipped, because their matches are indistinguishable from chance.
    """

    masks: tuple[str, ...] = ("##-####", "##--#-###")
    window: int = 13
    min_matches: int = 11
    min_words: int = 5

    def __post_init__(self) -> None:
        if any(
            mask[0] != "#" or mask[-1] != "#" or len(mask) > self.window
            for mask in self.masks
        ):
            raise ValueError(
                "A mask must start and end with '#' and fit into the window"
            )
        if not (
            0 < self.min_words <= self.window < 64
            and 0 < self.min_matches <= self.window
        ):
            raise ValueError(
                "min_words and min_matches must be from 1 to the window, which has 63 words at most"
            )
        for pattern in self.full_masks(self.window):
            if not _any_mask_matches(self.masks, pattern):
                raise ValueError(
                    f"No mask finds an overlap whose words agree as in {pattern}"
                )

    def replaceable(self, length: int) -> int:
        """Return the number of mismatches allowed in a window of `length` words."""
        return length * (self.window - self.min_matches) // self.window

    def full_masks(self, length: int) -> list[str]:
        """Return one mask for each placement of the maximum allowed mismatches in a window of `length` words."""
        mismatch_sets = combinations(range(length), self.replaceable(length))
        return [
            "".join("-" if pos in mismatches else "#" for pos in range(length))
            for mismatches in mismatch_sets
        ]

    def masks_for(self, length: int) -> list[str]:
        """Return masks that together detect every overlap with a window of `length` words."""
        masks = [mask for mask in self.masks if len(mask) <= length]
        for sub_length in (
            range(self.min_words, length + 1) if length < self.window else ()
        ):
            for pattern in self.full_masks(sub_length):
                if self.replaceable(sub_length) == self.replaceable(
                    length
                ) and not _any_mask_matches(masks, pattern):
                    masks.append(pattern.strip("-"))
        return masks


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily | None = None
) -> DataFrame:
    """Return one row per leaked passage in a text: `doc_id`, `text_hash`, `item_id`, `first_word` and `last_word`.

    Matched windows that overlap each other are merged into a passage spanning the first to the last matching word
    (0-based); `item_id` is the smallest matched item id. Null and empty texts never match. Null, empty and too-short
    items are skipped, with a warning giving their count; see `benchmark_coverage_report`. Duplicate rows on either
    side count once, and an empty input on either side produces no rows.
    """
    search = _OverlapSearch(docs, benchmark, family or SeedFamily())
    min_item_id = F.min("item_id").alias("item_id")
    match_bits = F.bin("agreeing")
    leaked = (
        search.matches()
        .groupBy("window")
        .agg(min_item_id, F.bit_or("agreeing").alias("agreeing"))
    )
    # Both sides are materialized, so that the join can split skewed partitions when a window occurs in many texts.
    spans = (
        search.text_windows.selectExpr(*DOC_KEY, "start", _WINDOW_HASH)
        .join(materialize(leaked), "window")
        .select(
            *DOC_KEY,
            "item_id",
            (F.col("start") + F.instr(F.reverse(match_bits), "1") - 1).alias(
                "first_word"
            ),
            (F.col("start") + F.length(match_bits) - 1).alias("last_word"),
        )
    )
    window_spec = Window.partitionBy(*DOC_KEY).orderBy("first_word")
    prev_max_end = F.max("last_word").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    passage_start = F.when(
        F.col("first_word") > F.coalesce(prev_max_end, F.lit(-1)), F.col("first_word")
    )
    passages = spans.withColumn("opening", passage_start).withColumn(
        "first_word", F.max("opening").over(window_spec)
    )
    merged = passages.groupBy(*DOC_KEY, "first_word").agg(
        min_item_id, F.max("last_word").alias("last_word")
    )
    return merged.select(*DOC_KEY, "item_id", "first_word", "last_word")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily | None = None
) -> DataFrame:
    """Add `contaminated`, `n_overlaps` and `longest_overlap` (in words, 0 if none) to every row of `docs`.

    Existing columns of the same name are replaced. See `find_overlaps` for the passage definition and edge cases.
    """
    overlap_stats = (
        find_overlaps(docs, benchmark, family)
        .groupBy(*DOC_KEY)
        .agg(
            F.count("*").alias("n_overlaps"),
            F.max(F.expr("last_word - first_word + 1")).alias("longest_overlap"),
        )
    )
    flagged = join_on_doc_key(docs, overlap_stats, "left").fillna(
        0, ["n_overlaps", "longest_overlap"]
    )
    return flagged.withColumn("contaminated", F.col("n_overlaps") > 0)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily | None = None
) -> DataFrame:
    """Drop the rows of `docs` that overlap a benchmark item, leaving the rest unchanged."""
    search = _OverlapSearch(docs, benchmark, family or SeedFamily())
    leaked = materialize(search.matches().select("window").distinct())
    hits = search.text_windows.selectExpr(*DOC_KEY, _WINDOW_HASH).join(
        leaked, "window", "left_semi"
    )
    return join_on_doc_key(docs, hits.select(*DOC_KEY).distinct(), "left_anti")


def benchmark_coverage_report(
    benchmark: DataFrame, family: SeedFamily | None = None
) -> DataFrame:
    """Return each distinct item's `item_id`, `n_words` and whether it is long enough to be `searched`."""
    n_words = F.size("words")
    is_searchable = n_words >= (family or SeedFamily()).min_words
    return _hash_benchmark_items(benchmark).select(
        "item_id", n_words.alias("n_words"), is_searchable.alias("searched")
    )


class _OverlapSearch:
    """Holds the distinct benchmark item windows and the candidate `text_windows` that may share a seed with one."""

    def __init__(
        self, docs: DataFrame, benchmark: DataFrame, family: SeedFamily
    ) -> None:
        self._family = family
        items = materialize(_hash_benchmark_items(benchmark)).withColumn(
            "length", F.least(F.size("words"), F.lit(family.window))
        )
        stats = (
            items.groupBy("length")
            .agg(F.expr("count(*) AS items"), F.expr("sum(size(words)) AS words"))
            .collect()
        )
        if n_short := sum(row.items for row in stats if row.length < family.min_words):
            log.warning(
                "%d benchmark items have fewer than %d words and are not searched",
                n_short,
                family.min_words,
            )
        lengths = {
            family.window,
            *(row.length for row in stats if row.length >= family.min_words),
        }
        masks = self._masks = {
            length: family.masks_for(length) for length in sorted(lengths)
        }

        searchable = items.filter(F.col("length") >= family.min_words)
        n_seeds = sum(row.words * len(masks.get(row.length, ())) for row in stats)
        seeds = searchable.select("words").mapInArrow(
            lambda batches: _item_seeds(batches, masks), "seed bigint"
        )
        bloom = broadcast(
            docs.sparkSession, BloomFilter.of(seeds, 2 * n_seeds, _MAX_FILTER_BITS)
        )
        texts = docs.select(*key_columns(), sanitized_text().alias("text"))
        schema = f"{texts.drop('text').schema.toDDL()}, start bigint, words array<int>"
        candidates = texts.mapInArrow(
            lambda batches: _candidate_windows(batches, masks, bloom.value.passing),
            schema,
        )
        self.text_windows = materialize(candidates)
        windows = F.expr(
            "explode(transform(sequence(1, size(words) - length + 1), at -> slice(words, at, length)))"
        )
        exploded = searchable.select("item_id", windows.alias("words"))
        self._item_windows = materialize(
            exploded.groupBy("words").agg(F.min("item_id").alias("item_id"))
        )

    def matches(self) -> DataFrame:
        """Return verified matches: the text `window` hash, `item_id` and `agreeing`, a bitmask of the matching words.

        Some matched items may be omitted, but the smallest `item_id` and every matching word appear in some row.
        """
        texts, items = self.text_windows.select("words").distinct(), self._item_windows
        placements = {
            length: _mask_placements(masks, length)
            for length, masks in self._masks.items()
        }
        texts, items = _with_seeds(texts, placements), _with_seeds(items, placements)
        hot_seeds, n_hot = materialize_counted(
            items.groupBy("seed").count().filter(F.col("count") > _MAX_PARTNERS)
        )
        if n_hot:
            full_masks = {
                length: self._family.full_masks(length) for length in self._masks
            }
            rehashed_texts, rehashed_items = (
                _with_seeds(
                    side.join(hot_seeds, "seed", "left_semi").drop("seed").distinct(),
                    full_masks,
                )
                for side in (texts, items)
            )
            deduped = rehashed_items.groupBy("seed").agg(
                F.min("item_id").alias("item_id"), F.min("words").alias("words")
            )
            texts, items = texts.unionByName(rehashed_texts), items.join(
                hot_seeds, "seed", "left_anti"
            ).unionByName(deduped)
        pairs = texts.join(items.withColumnRenamed("words", "item_words"), "seed")
        match_flags = (
            "zip_with(words, item_words, (ours, theirs) -> bigint(ours = theirs))"
        )
        compared = pairs.selectExpr(
            "*",
            f"aggregate(reverse({match_flags}), 0L, (bits, bit) -> 2 * bits + bit) AS agreeing",
        )
        min_matches = F.lit(
            [
                length - self._family.replaceable(length)
                for length in range(self._family.window + 1)
            ]
        )
        verified = compared.filter(
            F.bit_count("agreeing") >= min_matches[F.size("words")]
        )
        return verified.selectExpr(_WINDOW_HASH, "item_id", "agreeing")


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


def _mask_placements(masks: Sequence[str], length: int) -> list[str]:
    """Return each mask shifted to every offset at which it fits in a window of `length` words."""
    return [
        "-" * start + mask for mask in masks for start in range(length - len(mask) + 1)
    ]


def _any_mask_matches(masks: Sequence[str], pattern: str) -> bool:
    """Return whether any mask can be placed so that it hashes only the matching (`#`) positions of `pattern`."""
    return any(
        set(_mask_offsets(shifted)) <= set(_mask_offsets(pattern))
        for shifted in _mask_placements(masks, len(pattern))
    )


def _with_seeds(windows: DataFrame, masks: Mapping[int, Sequence[str]]) -> DataFrame:
    """Explode each window of `words` into one row per mask for its length, adding the masked hash as `seed`."""

    def to_bitmasks(length: int) -> Column:
        return F.expr(
            f"array({', '.join(f'{sum(1 << pos for pos in _mask_offsets(mask))}L' for mask in masks[length])})"
        )

    masks_by_length = F.create_map(
        *(item for length in masks for item in (F.lit(length), to_bitmasks(length)))
    )
    masked_words = (
        F.expr(f"IF(bit_get(mask, {pos}) = 1, get(words, {pos}), NULL)")
        for pos in range(max(masks))
    )
    exploded = windows.withColumn("mask", F.explode(masks_by_length[F.size("words")]))
    return exploded.withColumn(
        "seed", F.xxhash64("mask", F.size("words"), *masked_words)
    ).drop("mask")


def _hash_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate benchmark items and replace `text` with `words`, an array of word hashes."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[bounds] for batch in batches for bounds in block_bounds(batch["text"])
        ):
            text_indices, words = _word_hashes(block["text"])
            offsets = lengths_to_offsets(
                np.bincount(text_indices, minlength=len(block))
            )
            yield block.drop_columns("text").append_column(
                "words", pa.ListArray.from_arrays(offsets, words)
            )

    items = benchmark.select("item_id", sanitized_text().alias("text")).distinct()
    return items.mapInArrow(
        hash_batches, f"{items.drop('text').schema.toDDL()}, words array<int>"
    )


def _item_seeds(
    batches: Iterator[pa.RecordBatch], masks: Mapping[int, Sequence[str]]
) -> Iterator[pa.RecordBatch]:
    """Yield two Bloom filter keys per item seed: the seed itself, and the seed plus the item's window length."""
    for batch in batches:
        lengths = np.minimum(
            pc.list_value_length(batch["words"]).to_numpy(), max(masks)
        )
        for length, length_masks in masks.items():
            items = batch["words"].filter(lengths == length)
            words = items.flatten().to_numpy().astype(np.uint64)
            item_indices = pc.list_parent_indices(items).to_numpy()
            for mask in length_masks:
                _, seeds = _masked_seed_hashes(
                    words, item_indices, mask, lambda seeds: np.arange(len(seeds))
                )
                yield pa.record_batch(
                    {"seed": np.concatenate((seeds, seeds + length)).view(np.int64)}
                )


def _candidate_windows(
    batches: Iterator[pa.RecordBatch],
    masks: Mapping[int, Sequence[str]],
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield each text window once if it has a seed passing `seed_filter`. Positions outside the text are padded."""
    for block in (
        batch[bounds] for batch in batches for bounds in block_bounds(batch["text"])
    ):
        text_indices, words = _word_hashes(block["text"])
        offsets, words_u64 = lengths_to_offsets(
            np.bincount(text_indices, minlength=len(block))
        ), words.astype(np.uint64)
        hits = {
            mask: _masked_seed_hashes(words_u64, text_indices, mask, seed_filter)
            for mask in set().union(*masks.values())
        }
        for length, length_masks in masks.items():
            # Identify each window by its text index and end position, packed into one integer.
            window_keys = []
            for mask in length_masks:
                starts = hits[mask][0][seed_filter(hits[mask][1] + length)]
                window_keys += [
                    text_indices[starts] << 32 | starts + span
                    for span in range(len(mask), length + 1)
                ]
            window_keys = np.unique(np.concatenate(window_keys))
            for batch_start in range(0, len(window_keys), _BATCH_ROWS):
                text_idx, end = np.divmod(
                    window_keys[batch_start : batch_start + _BATCH_ROWS], 1 << 32
                )
                positions = end[:, None] + np.arange(-length, 0)
                in_bounds = (positions >= offsets[text_idx, None]) & (
                    positions < offsets[text_idx + 1, None]
                )
                padded = np.where(
                    in_bounds, words.take(positions, mode="clip"), _PADDING_HASH
                ).ravel()
                rows = (
                    block.select(DOC_KEY)
                    .take(text_idx)
                    .append_column("start", pa.array(end - length - offsets[text_idx]))
                )
                yield rows.append_column(
                    "words",
                    pa.ListArray.from_arrays(
                        np.arange(len(text_idx) + 1) * length, padded
                    ),
                )


def _masked_seed_hashes(
    words: np.ndarray,
    text_indices: np.ndarray,
    mask: str,
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of seeds that `seed_filter` selects by index and that lie within one text."""
    n_positions = len(words) - len(mask) + 1
    results = [(np.zeros(0, np.int64), words[:0])]
    for start in range(0, n_positions, _BATCH_ROWS):
        seeds = np.full(
            min(_BATCH_ROWS, n_positions - start),
            sum(1 << pos for pos in _mask_offsets(mask)),
            np.uint64,
        )
        for offset in _mask_offsets(mask):
            seeds += words[start + offset :][: len(seeds)]
            seeds *= HASH_MULTIPLIER
        positions = start + seed_filter(seeds)
        positions = positions[
            text_indices[positions] == text_indices[positions + len(mask) - 1]
        ]
        results.append((positions, seeds[positions - start]))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each word with a letter or digit, ignoring case and all other characters."""
    tokens = TextSegments.of(pc.utf8_split_whitespace(texts))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.distinct), r"[^\pL\pN]+", ""
    )
    words = tokens.without_empty(normalized)
    return words.owner, (hash_strings(normalized).astype(np.int32) | 1)[words.ids]
