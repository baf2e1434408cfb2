"""Resample a corpus to target domain weights with soft domain assignments, using only DataFrame operations.

A document contributes tokens to each domain in proportion to its posterior times its sampling rate.
The rates are fitted by least squares with projected gradient descent so that the expected token
totals match the targets. Each step is a single aggregation over all documents and collects only a few
totals per domain to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queueframe.llm.corpus import DOC_KEY, join_on_doc_key, deterministic_uniform
from queueframe.llm.domains import DomainClassifier, domain_posteriors
from queueframe.storage.workspace import materialize

log = logging.getLogger(__name__)

# Line search candidates: each iteration tries all of them and picks the best. The first never overshoots.
_STEP_SIZES = (1.0, 1.5, 3.0, 8.0, 32.0)
_CHECKPOINT_INTERVAL = 8


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. `rates` has the `domain_posteriors` columns plus `rate`; the dicts hold tokens per domain."""

    rates: DataFrame
    domains: list[str]
    available: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]


@dataclass(frozen=True)
class _Objective:
    """Least-squares objective. Errors are normalised by token count so large and small domains converge together."""

    targets: list[float]
    available: list[float]

    def errors(self, totals: Sequence[float]) -> list[float]:
        triples = zip(totals, self.targets, self.available, strict=True)
        return [
            (total - target) / max(tokens, 1.0) for total, target, tokens in triples
        ]

    def loss(self, totals: Sequence[float]) -> float:
        pairs = zip(self.errors(totals), self.available, strict=True)
        return sum(error**2 * max(tokens, 1.0) for error, tokens in pairs)

    def is_met(self, totals: Sequence[float], tolerance: float) -> bool:
        pairs = zip(totals, self.targets, strict=True)
        return all(
            abs(total - target) <= tolerance * max(target, 1) for total, target in pairs
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    budget: float = 0.65,
    max_rate: float = 1.0,
    smoothing: float = 0.7,
    tolerance: float = 1e-3,
    max_steps: int = 50,
) -> Mixture:
    """Fit per-document sampling rates in [0, `max_rate`] to split `budget` times the corpus token count by `weights`.

    Domains missing from `weights` have a target of zero. By default, each weight is the domain's token share raised to
    the power `smoothing`, which upweights small domains. Infeasible targets, such as one for a domain with no tokens,
    are approximated as closely as possible and logged as a warning. Identical texts get identical rates, and documents
    with no tokens get the rate implied by their priors. If the classifier has no domains, every rate is
    `min(budget, max_rate)`.
    """
    domains = classifier.domains
    if weights is not None and (
        min(weights.values(), default=0) < 0 or not sum(weights.values()) > 0
    ):
        raise ValueError(
            "The weights must not be negative, and at least one must be positive"
        )
    rates = materialize(domain_posteriors(docs, classifier)).withColumn(
        "rate", F.lit(float(min(budget, max_rate)))
    )
    if not domains:
        return Mixture(rates, [], {}, {}, {})
    (available,) = _token_totals(rates, [F.lit(1.0)], len(domains))
    weights = weights or {
        domain: tokens**smoothing
        for domain, tokens in zip(domains, available, strict=True)
    }
    tokens_per_weight = budget * sum(available) / (sum(weights.values()) or 1)
    objective = _Objective(
        [weights.get(domain, 0) * tokens_per_weight for domain in domains], available
    )

    expected = [tokens * min(budget, max_rate) for tokens in available]
    for step in range(1, max_steps + 1):
        if objective.is_met(expected, tolerance):
            break
        previous_loss = objective.loss(expected)
        rates, expected = _projected_gradient_step(rates, objective, expected, max_rate)
        if objective.loss(expected) > (1 - tolerance) * previous_loss:
            break
        if step % _CHECKPOINT_INTERVAL == 0:
            rates = materialize(rates)

    by_domain = (
        dict(zip(domains, tokens, strict=True))
        for tokens in (available, objective.targets, expected)
    )
    mixture = Mixture(rates, domains, *by_domain)
    unknown = [
        domain for domain, weight in weights.items() if weight and domain not in domains
    ]
    if unknown or not objective.is_met(expected, tolerance):
        log.warning(
            "Expecting %s tokens for the targets %s; unknown: %s",
            mixture.expected,
            mixture.targets,
            unknown,
        )
    return mixture


def assign_copies(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add `n_tokens`, the most likely `domain`, its `posterior`, `rate` and the sampled number of `copies` to `docs`.

    Existing columns of the same name are overwritten. Ties go to the first domain by name. Empty input produces
    an empty DataFrame.
    """
    max_posterior = F.array_max("posteriors")
    domain = F.get(
        F.lit(mixture.domains).cast("array<string>"),
        F.array_position("posteriors", max_posterior).cast("int") - 1,
    )
    assignments = mixture.rates.select(
        *DOC_KEY,
        "n_tokens",
        domain.alias("domain"),
        max_posterior.alias("posterior"),
        "rate",
        _copies(seed).alias("copies"),
    )
    return join_on_doc_key(docs, assignments, "inner", may_broadcast=False)


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Resample `docs`, emitting each row unchanged `rate` times, with stochastic rounding.

    Sampling is deterministic given the ID, text and `seed`. Rates of at most 1 never duplicate a row.
    """
    sampled = mixture.rates.select(*DOC_KEY, _copies(seed).alias("copies")).filter(
        "copies > 0"
    )
    joined = join_on_doc_key(
        docs.select("doc_id", "text", F.struct("*").alias("row")), sampled, "inner"
    )
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _projected_gradient_step(
    rates: DataFrame, objective: _Objective, totals: list[float], max_rate: float
) -> tuple[DataFrame, list[float]]:
    """Take one gradient descent step, clip to [0, `max_rate`], and return the updated rates and token totals."""
    gradient = sum(
        F.col("posteriors")[index] * error
        for index, error in enumerate(objective.errors(totals))
    )
    with_gradient = rates.withColumn("slope", gradient)
    unclipped = (
        F.col("rate") - step_size * F.col("slope") for step_size in _STEP_SIZES
    )
    projected = [
        F.least(F.greatest(rate, F.lit(0.0)), F.lit(max_rate)) for rate in unclipped
    ]
    candidates = zip(
        projected, _token_totals(with_gradient, projected, len(totals)), strict=True
    )
    best_rate, best_totals = min(
        candidates, key=lambda candidate: objective.loss(candidate[1])
    )
    return with_gradient.withColumn("rate", best_rate).drop("slope"), best_totals


def _copies(seed: int) -> Column:
    return F.floor(
        F.col("rate") + deterministic_uniform(F.lit(seed), *map(F.col, DOC_KEY))
    ).cast("int")


def _token_totals(
    df: DataFrame, rate_cols: Sequence[Column], n_domains: int
) -> list[list[float]]:
    """Compute the expected token count per domain for each rate expression."""
    tokens = F.col("n_rows") * F.col("n_tokens")
    weighted = df.select(
        "posteriors",
        *((tokens * rate).alias(f"drawn_{i}") for i, rate in enumerate(rate_cols)),
    )
    posteriors = [F.col("posteriors")[index] for index in range(n_domains)]
    agg_exprs = (
        F.array(
            *(
                F.coalesce(F.sum(F.col(name) * posterior), F.lit(0.0))
                for posterior in posteriors
            )
        )
        for name in weighted.columns[1:]
    )
    return list(weighted.agg(*agg_exprs).first())
