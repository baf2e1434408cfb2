"""Queries that run the LLM data operators on a directory with `documents`, `labels` and `benchmark` tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.llm.collocations import (
    index_corpus,
    mine_collocations,
    top_collocations,
)
from queueframe.llm.corpus import is_held_out, literal_map, read_corpus
from queueframe.llm.decontamination import flag_contaminated
from queueframe.llm.domains import train_domain_classifier
from queueframe.llm.language import identify_language, learn_profiles
from queueframe.llm.language_model import score_texts, train_language_model
from queueframe.llm.merkle import (
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    proof_digest,
)
from queueframe.llm.mixing import assign_copies, fit_mixture
from queueframe.llm.personal_data import BASE_KINDS, find_personal_data
from queueframe.llm.quality_classifier import fit_neighbours, score_quality
from queueframe.llm.quality_rules import apply_rules, learn_thresholds, measure_quality
from queueframe.llm.sharding import assign_shards, record_size
from queueframe.llm.simhash import near_duplicate_groups
from queueframe.llm.token_counts import WordBpe, count_tokens
from queueframe.storage.workspace import materialize

SHARDS = 40


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` of training to evaluate accuracy."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", is_held_out(4, 2))
    profiles = learn_profiles(docs.filter(~F.col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score", "margin"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap a benchmark item, with the overlap count and the longest overlap in words."""
    flagged_df = flag_contaminated(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "n_overlaps", "longest_overlap")


def mixture_rates(
    spark: SparkSession, data_dir: str, domain_column: str = "lang"
) -> DataFrame:
    """Return each document's sampling rate, copy count and target domain weight in a mixture favouring small domains."""
    docs = read_corpus(spark, data_dir)
    mixture = fit_mixture(docs, train_domain_classifier(docs, domain_column))
    total_tokens = sum(mixture.targets.values()) or 1
    weights = literal_map(
        {domain: tokens / total_tokens for domain, tokens in mixture.targets.items()}
    )
    sampled_df = assign_copies(docs, mixture).withColumn(
        "target_weight", weights[F.col("domain")]
    )
    return sampled_df.select(
        "doc_id", "n_tokens", "domain", "posterior", "target_weight", "rate", "copies"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context length of `limit` tokens.

    `tokenizer_file` defaults to `$TOKENIZER_DIR/word_bpe_49k.json`.
    """
    tokenizer = WordBpe.load(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    counts_df = count_tokens(read_corpus(spark, data_dir), tokenizer)
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's quality metrics against the fixed rules and the thresholds for its language and source."""
    metrics_df = materialize(measure_quality(read_corpus(spark, data_dir)).drop("text"))
    return apply_rules(metrics_df, learn_thresholds(metrics_df)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the base kinds, and all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality. Labels for a fifth of the documents are `held_out` to evaluate accuracy."""
    docs = read_corpus(spark, data_dir)
    held_out = is_held_out(5, 0)
    model = fit_neighbours(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to slots in `SHARDS` shards of roughly equal byte size.

    Null text is checksummed as an empty string. `grown_shard` is null because changing the shard count moves
    every shard boundary.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    records_df = read_corpus(spark, data_dir).select(
        "doc_id", record_size().alias("size"), checksum
    )
    # The text column has been dropped, so each task can cover a much larger byte range.
    sharded = assign_shards(
        records_df,
        SHARDS,
        F.col("size"),
        [F.col("doc_id"), F.col("text_crc32")],
        range_bytes=1 << 30,
    )
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases of 2 to 5 words that occur at least 100 times.

    `a` is the phrase count, `l` and `r` are the counts of the left and right parts at its weakest split, and `n` is
    the total word count.
    """
    collocations = mine_collocations(
        index_corpus(read_corpus(spark, data_dir), max_words=5), min_count=100
    )
    return top_collocations(collocations, 2000).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n",
        "score",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under recurrent and unigram models. A seventh are `held_out` of training."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", is_held_out(7, 2).alias("held_out"), "text"
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    scored_df = score_texts(docs, model).withColumn(
        "train_tokens", F.lit(model.n_tokens).cast("bigint")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ternary Merkle manifest by source and verify each document's inclusion proof against a modified copy.

    The copy strips line feeds from documents whose id has an even checksum.
    """
    fields = ("doc_id", "source", "lang", "n_chars")
    copied_text = F.when(is_held_out(2, 0), F.replace("text", F.lit("\n"))).otherwise(
        F.col("text")
    )
    digests = leaf_digest(*fields, "text").alias("leaf"), leaf_digest(
        *fields, copied_text
    ).alias("copied_leaf")
    manifest = build_manifest(
        read_corpus(spark, data_dir).select("doc_id", "source", *digests), arity=3
    )
    proof_cols = proof_digest().alias("proof_sha256"), compute_root_from_proof(
        "copied_leaf"
    ).alias("folded_root")
    proofs_df = manifest.entries.select(
        "doc_id", "leaf", "subroot", "root", *proof_cols
    )
    return proofs_df.withColumn("verified", F.col("folded_root") == F.col("root"))
