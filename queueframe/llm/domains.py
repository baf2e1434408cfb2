"""Soft domain classification with naive Bayes over hashed tokens, using only DataFrame operations."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queueframe.llm.corpus import (
    DOC_KEY,
    key_columns,
    count_by_label,
    select_labelled_texts,
    sample_per_label,
)
from queueframe.storage.workspace import materialize

BUCKETS = 1 << 17
# Broadcast models with up to this many domains (at most 64 MiB). Larger models use an equivalent sort-merge join.
BROADCAST_DOMAINS = 64

_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model. `weights` has one row per `bucket` seen in training; `log_likelihoods` follows `domains`."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame


def train_domain_classifier(
    labelled_df: DataFrame,
    label_column: str,
    rows_per_domain: int = 2000,
    max_domains: int = 1000,
) -> DomainClassifier:
    """Train on about `rows_per_domain` texts per non-null label, computing priors from all labelled rows.

    Scoring produces a posterior for every text and domain, so a column with more than `max_domains` labels is
    rejected as a likely mistake. Empty input returns a classifier with no domains.
    """
    texts = select_labelled_texts(labelled_df, label_column)
    label_counts = count_by_label(texts, max_domains)
    words = sample_per_label(texts, label_counts, rows_per_domain).select(
        "label", F.explode(_split_tokens()).alias("word")
    )
    domain_counts = F.array(
        *(F.count_if(F.col("label") == domain) for domain in label_counts)
    ).cast("array<bigint>")
    counts = materialize(
        words.filter("word != ''").groupBy(_hash_bucket()).agg(domain_counts.alias("n"))
    )
    count_cols = [F.col("n")[index] for index in range(len(label_counts))]
    n_buckets, *totals = counts.agg(
        F.count("*"), *(F.coalesce(F.sum(n), F.lit(0)) for n in count_cols)
    ).first()
    log_likelihoods = F.array(
        *(
            F.log((n + _SMOOTHING) / (total + _SMOOTHING * n_buckets))
            for n, total in zip(count_cols, totals, strict=True)
        )
    )
    log_priors = [
        math.log(count / sum(label_counts.values())) for count in label_counts.values()
    ]
    return DomainClassifier(
        list(label_counts),
        log_priors,
        counts.select("bucket", log_likelihoods.alias("log_likelihoods")),
    )


def domain_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return `DOC_KEY`, `n_rows`, `n_tokens` and `posteriors` (in domain order) for each distinct id and text.

    The full text is tokenized on ASCII whitespace. Texts with no known tokens, including null and empty texts,
    fall back to the priors.
    """
    # Compute the key before exploding to hash each text once, not per word. A plain explode would split the text twice.
    tokenized = docs.select(*key_columns(), _split_tokens().alias("words"))
    words = tokenized.select(
        *DOC_KEY, F.posexplode_outer("words").alias("place", "word")
    )
    count_exprs = {
        "starts": (F.col("place") == 0).cast("int"),
        "tokens": (F.col("word") != "").cast("int"),
    }
    words = words.select(
        *DOC_KEY,
        _hash_bucket(),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    if len(classifier.domains) <= BROADCAST_DOMAINS:
        weights = F.broadcast(classifier.weights)
    else:
        # Pre-aggregate before the join so each word is shuffled once per text, regardless of its frequency.
        weights = classifier.weights.hint("merge")
        words = words.groupBy(*DOC_KEY, "bucket").agg(
            *(F.sum(name).alias(name) for name in count_exprs)
        )
    n_rows = F.sum("starts")
    logits = [
        log_prior
        + F.coalesce(
            F.sum(F.col("tokens") * F.col("log_likelihoods")[index]), F.lit(0.0)
        )
        / n_rows
        for index, log_prior in enumerate(classifier.log_priors)
    ]
    logits_df = (
        words.join(weights, "bucket", "left")
        .groupBy(*DOC_KEY)
        .agg(
            n_rows.alias("n_rows"),
            (F.sum("tokens") / n_rows).cast("bigint").alias("n_tokens"),
            F.array(*logits).cast("array<double>").alias("logits"),
        )
    )
    odds_df = logits_df.withColumn(
        "odds",
        F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits"))),
    )
    totals_df = odds_df.withColumn(
        "total", F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    )
    posteriors = F.transform("odds", lambda x: x / F.col("total"))
    return totals_df.select(
        *DOC_KEY, "n_rows", "n_tokens", posteriors.alias("posteriors")
    )


def _split_tokens() -> Column:
    return F.split(F.coalesce("text", F.lit("")), r"\s")


def _hash_bucket() -> Column:
    return F.xxhash64("word").bitwiseAND(BUCKETS - 1).alias("bucket")
