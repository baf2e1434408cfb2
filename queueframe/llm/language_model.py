"""Score texts with a gated recurrent (GRU) language model trained on the whole corpus.

Texts are tokenized by lowercasing A to Z, splitting on ASCII whitespace and appending an end token. The most
frequent words get dedicated symbols in the network. All other words are hashed by suffix into shared symbols,
and each takes a fraction of its symbol's probability proportional to its count plus one (unseen words have a
count of zero). This bounds the size of the network, while the full vocabulary of the corpus is kept in a
table.

Training runs in rounds, each on a different subset of the texts: every task trains a replica of the network
on its partition, and the replicas' parameters are averaged.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.llm.blocks import (
    TextSegments,
    block_bounds,
    hash_strings,
    map_text_blocks,
    lengths_to_offsets,
    sanitized_text,
    split_words,
)
from queueframe.llm.gru import END, Network, Trainer
from queueframe.plans.lookups import salted_join
from queueframe.storage.files import HadoopFileSystem
from queueframe.storage.workspace import materialize
from queueframe.tasks import broadcast

# Sentinel for the end token in the word counts table. Real words are never empty.
END_WORD = ""

_BLOCK_BYTES = 8 << 20
_SYMBOL_TYPE = np.dtype("<u2")
_AVERAGING_PARTITIONS = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters. Each epoch covers all tokens, `window` steps at a time.

    Counts for the `broadcast_words` most frequent words are broadcast; the rest are looked up with a join.
    That setting does not affect the results.
    """

    own_symbols: int = 1024
    shared_symbols: int = 512
    classes: int = 32
    width: int = 16
    window: int = 32
    rounds: int = 6
    epochs: int = 1
    learning_rate: float = 0.02
    seed: int = 0
    broadcast_words: int = 1 << 18
    longest_broadcast_word: int = 64

    def __post_init__(self) -> None:
        if (
            min(self.shared_symbols, self.classes, self.width, self.window, self.rounds)
            < 1
        ):
            raise ValueError(
                "A network needs at least one shared symbol, class, unit, step and round"
            )
        if (
            self.own_symbols > self.broadcast_words
            or self.own_symbols + self.shared_symbols >= 1 << 16
        ):
            raise ValueError(
                "own_symbols may not exceed broadcast_words, nor all symbols 65,535"
            )


class _EncodedBlock(NamedTuple):
    """A block of texts encoded as symbols, with its words and each distinct word's lexicon index (-1 if absent)."""

    symbols: np.ndarray
    lengths: np.ndarray
    words: TextSegments
    ranks: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """The top `words` by descending frequency, with their `counts`. The first `n_own` map to symbols 1 to `n_own`."""

    words: pa.Array
    counts: np.ndarray
    n_own: int
    n_shared: int

    def encode(self, texts: pa.Array) -> _EncodedBlock:
        words = split_words(pc.ascii_lower(texts))
        ranks = pc.index_in(words.distinct, self.words).fill_null(-1).to_numpy()
        shared_ids = self.n_own + _suffix_buckets(words.distinct, self.n_shared)
        word_to_symbol = 1 + np.where(
            (ranks >= 0) & (ranks < self.n_own), ranks, shared_ids
        )
        symbols = np.full(len(words.ids) + len(texts), END, _SYMBOL_TYPE)
        symbols[np.arange(len(words.ids)) + words.owner] = word_to_symbol[words.ids]
        return _EncodedBlock(
            symbols, np.bincount(words.owner, minlength=len(texts)) + 1, words, ranks
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` holds each training `word` and its `count`; `masses` holds smoothed symbol counts."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_types: int
    lexicon: Lexicon
    masses: np.ndarray
    network: Network


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count all tokens in the `text` column and train a model on them. Other columns are ignored.

    A null or empty text yields only an end token, and rows are not deduplicated. When assigning dedicated symbols,
    frequency ties are broken by byte order. Empty input produces a uniform distribution over symbols. The counts
    are independent of partitioning; the trained network varies slightly with it.
    """
    counts = materialize(_count_words(docs, config.shared_symbols))
    is_word = F.col("word") != END_WORD
    n_shared = config.shared_symbols
    short_words = counts.filter(
        is_word & (F.octet_length("word") <= config.longest_broadcast_word)
    )
    top_words = _most_frequent_words(short_words, config.broadcast_words)
    n_own = min(config.own_symbols, len(top_words))
    lexicon = Lexicon(
        top_words["word"].combine_chunks(),
        top_words["count"].to_numpy(),
        n_own,
        n_shared,
    )

    aggregates = F.sum("count").alias("tokens"), F.count("*").alias("types")
    totals = (
        counts.groupBy(F.when(is_word, F.col("ending")).alias("ending"))
        .agg(*aggregates)
        .collect()
    )
    n_texts = sum(row.tokens for row in totals if row.ending is None)
    shared_masses = np.ones(n_shared, np.int64)
    for row in totals:
        if row.ending is not None:
            shared_masses[row.ending] += row.tokens + row.types
    np.subtract.at(
        shared_masses,
        top_words["ending"].to_numpy()[:n_own],
        lexicon.counts[:n_own] + 1,
    )
    masses = np.concatenate(([n_texts + 1], lexicon.counts[:n_own] + 1, shared_masses))

    network = Network.untrained(masses, config.classes, config.width, config.seed)
    if n_texts and config.epochs:
        network = _train(network, _encode_texts(docs, lexicon, config), config)
    n_tokens = sum(row.tokens for row in totals)
    n_types = sum(row.types for row in totals)
    return LanguageModel(
        counts.drop("ending"), n_texts, n_tokens, n_types, lexicon, masses, network
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of `docs`, dropping `text` and adding five columns that overwrite any of the same name.

    - `n_tokens` and `n_known`: the token count, and how many of those tokens occur in the training texts.
    - `score`: the log10 probability of the whole text, without truncation; `perplexity` is the per-token perplexity.
    - `base_score`: the log10 probability under a baseline unigram model with add-one smoothing.

    A null or empty text is scored as a single end token. Empty input returns no rows.
    """
    broadcast_model = broadcast(docs.sparkSession, replace(model, counts=None))
    fields = {
        **dict.fromkeys(("n_tokens", "n_known"), pa.int64()),
        **dict.fromkeys(("log_counts", "score"), pa.float64()),
        "rare_words": pa.string(),
    }
    metrics = map_text_blocks(
        lambda texts: _score_block(texts, broadcast_model.value), fields, _BLOCK_BYTES
    )
    rows = docs.select(
        F.struct("*").withField("text", F.lit(True)).alias("row"),
        metrics.alias("measured"),
    )
    scored = materialize(
        rows.select(
            "row", "measured.*", F.monotonically_increasing_id().alias("number")
        )
    )
    rare_words = scored.select(
        "number", F.explode_outer(F.split("rare_words", " ")).alias("word")
    )
    # Salt against skew: a word left out of the lexicon (too long, or rare in training) may still be frequent here.
    rare_stats = (
        salted_join(
            rare_words.filter(F.col("word") != END_WORD),
            model.counts,
            ["word"],
            "number",
        )
        .groupBy("number")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    score = F.col("score") + F.col("rare_log_counts")
    log_total = math.log10(model.n_tokens + model.n_types + 1)
    new_cols = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_known") + F.col("rare_known"),
        "base_score": F.col("log_counts")
        + F.col("rare_log_counts")
        - F.col("n_tokens") * log_total,
        "score": score,
        "perplexity": F.pow(10.0, -score / F.col("n_tokens")),
    }
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("text", *new_cols)
    ]
    # Both sides can have one row per text, so use a sort-merge join rather than a broadcast.
    joined = scored.join(rare_stats.hint("merge"), "number", "left").fillna(
        0, ["rare_known", "rare_log_counts"]
    )
    return joined.select(
        *input_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def save_language_model(model: LanguageModel, path: str) -> None:
    """Save a model to a new directory: first the counts as Parquet, then the remaining bounded-size state as JSON."""
    model.counts.write.parquet(f"{path}/counts")
    state = vars(model) | {
        "counts": None,
        "lexicon": vars(model.lexicon),
        "network": vars(model.network),
    }
    state_json = json.dumps(state, default=lambda array: array.tolist())
    HadoopFileSystem(model.counts.sparkSession, path).write_text(
        f"{path}/model.json", state_json
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by `save_language_model`. It produces the same scores as the original."""
    saved = LanguageModel(
        **json.loads(HadoopFileSystem(spark, path).read_text(f"{path}/model.json"))
    )
    lexicon = Lexicon(**saved.lexicon)
    network = Network(**saved.network)
    return replace(
        saved,
        counts=spark.read.parquet(f"{path}/counts"),
        lexicon=replace(
            lexicon,
            words=pa.array(lexicon.words, pa.string()),
            counts=np.array(lexicon.counts, np.int64),
        ),
        masses=np.array(saved.masses),
        network=Network(
            np.array(network.parameters, np.float32),
            np.array(network.class_starts),
            network.width,
        ),
    )


def _suffix_buckets(words: pa.Array, n_shared: int) -> np.ndarray:
    """Hash the last two bytes of each word into one of `n_shared` buckets."""
    suffixes = pc.binary_slice(words.cast(pa.binary()), -2, 1 << 30).dictionary_encode()
    return (hash_strings(suffixes.dictionary) % n_shared).astype(np.int32)[
        suffixes.indices.to_numpy()
    ]


def _count_words(docs: DataFrame, n_shared: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch[0][bounds]
            for batch in batches
            for bounds in block_bounds(batch[0], _BLOCK_BYTES)
        ):
            token_counts = (
                pc.ascii_split_whitespace(pc.ascii_lower(texts))
                .flatten()
                .value_counts()
            )
            word_counts = token_counts.filter(
                pc.not_equal(token_counts.field("values"), END_WORD)
            )
            words = pa.concat_arrays(
                [word_counts.field("values").cast(pa.string()), pa.array([END_WORD])]
            )
            counts = np.append(word_counts.field("counts").to_numpy(), len(texts))
            yield pa.record_batch(
                {
                    "word": words,
                    "ending": _suffix_buckets(words, n_shared),
                    "count": counts,
                }
            )

    block_counts = docs.select(sanitized_text()).mapInArrow(
        count_partition, "word string, ending int, count bigint"
    )
    return block_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top `limit` words by count, filtering out those too rare to qualify before the per-partition sort."""
    min_count, n_candidates = 0, 0
    for bit_length, n_words in sorted(
        counts.groupBy(F.length(F.bin("count"))).count().collect(), reverse=True
    ):
        if n_candidates < limit:
            min_count = 1 << bit_length - 1
            n_candidates = n_candidates + n_words
    return (
        counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _encode_texts(
    docs: DataFrame, lexicon: Lexicon, config: TrainingConfig
) -> DataFrame:
    """Encode texts as `symbols` and materialize them partitioned by `round`, so each epoch reads the data once."""
    trimmed_lexicon = replace(
        lexicon, words=pa.concat_arrays([lexicon.words[: lexicon.n_own]]), counts=None
    )

    def encode(texts: pa.Array) -> dict[str, list[bytes]]:
        symbols, lengths, *_ = trimmed_lexicon.encode(texts)
        return {
            "symbols": [
                sequence.tobytes()
                for sequence in np.split(symbols, np.cumsum(lengths)[:-1])
            ]
        }

    encoded = docs.select(
        map_text_blocks(encode, {"symbols": pa.binary()}).symbols.alias("symbols")
    )
    # Randomize row order within each partition to break up runs of duplicates or of texts from the same source.
    keyed = encoded.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), F.monotonically_increasing_id())
    )
    with_round = keyed.withColumn(
        "round", F.pmod("draw", F.lit(config.rounds))
    ).sortWithinPartitions("round", "draw")
    return materialize(with_round, "round")


def _train(network: Network, texts: DataFrame, config: TrainingConfig) -> Network:
    n_rounds = config.rounds * config.epochs
    for round_idx in range(n_rounds):
        round_texts = texts.filter(F.col("round") == round_idx % config.rounds).select(
            "symbols"
        )
        network = _train_round(
            network,
            round_texts,
            config.window,
            config.learning_rate * (1 - round_idx / n_rounds),
        )
    return network


def _train_round(
    network: Network, texts: DataFrame, window: int, learning_rate: float
) -> Network:
    """Train one replica per partition and average their parameters, weighted by token count.

    Parameters are aggregated in slices on the executors, and only the average is collected to the driver.
    """
    broadcast_network = broadcast(texts.sparkSession, network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(broadcast_network.value, window, learning_rate)
        for block in (
            batch[0][bounds] for batch in batches for bounds in block_bounds(batch[0])
        ):
            trainer.learn(np.frombuffer(b"".join(block.to_pylist()), _SYMBOL_TYPE))
        if trainer.n_symbols:
            slices = enumerate(
                np.array_split(trainer.network.parameters, _AVERAGING_PARTITIONS)
            )
            rows = [
                {"slice": i, "weight": trainer.n_symbols, "values": values.tobytes()}
                for i, values in slices
            ]
            yield pa.RecordBatch.from_pylist(rows)

    def average_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        weights = defaultdict(int)
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums[row["slice"]] += row["weight"] * np.frombuffer(
                row["values"], np.float32
            ).astype(np.float64)
            weights[row["slice"]] += row["weight"]
        for slice_id, total in sums.items():
            mean = (total / weights[slice_id]).astype(np.float32)
            yield pa.record_batch({"slice": [slice_id], "values": [mean.tobytes()]})

    replicas = texts.mapInArrow(
        train_partition, "slice bigint, weight bigint, values binary"
    )
    means = sorted(
        replicas.repartition("slice")
        .mapInArrow(average_slices, "slice bigint, values binary")
        .collect()
    )
    broadcast_network.unpersist()
    parameters = np.frombuffer(b"".join(values for _, values in means), np.float32)
    return replace(network, parameters=parameters) if means else network


def _score_block(texts: pa.Array, model: LanguageModel) -> dict[str, object]:
    """Score a block of texts, treating words outside the lexicon as unseen and returning them in `rare_words`."""
    lexicon = model.lexicon
    symbols, lengths, words, ranks = lexicon.encode(texts)

    def sum_per_text(distinct_word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owner, distinct_word_values[words.ids], len(texts))

    rare_indices = np.flatnonzero((ranks < 0)[words.ids])
    n_rare = np.bincount(words.owner[rare_indices], minlength=len(texts))
    rare_words = words.distinct.cast(pa.string()).take(words.ids[rare_indices])
    log_counts = sum_per_text(
        np.log10(np.append(lexicon.counts, 0)[ranks] + 1)
    ) + math.log10(model.n_texts + 1)
    # Sum log10 P(word | symbol) per text. A word with a dedicated symbol has all of that symbol's mass.
    log_word_probs = log_counts - np.add.reduceat(
        np.log10(model.masses)[symbols], lengths_to_offsets(lengths)[:-1]
    )
    return {
        "n_tokens": lengths,
        "n_known": lengths - n_rare - (model.n_texts == 0),
        "log_counts": log_counts,
        "score": model.network.log_likelihoods(symbols, lengths) / math.log(10)
        + log_word_probs,
        "rare_words": pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare).astype(np.int32), rare_words
            ),
            " ",
        ),
    }
