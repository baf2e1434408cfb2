"""Tests for domain posteriors and sampling rates fitted to target domain weights."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from queueframe.llm.domains import domain_posteriors, train_domain_classifier
from queueframe.llm.mixing import assign_copies, sample_mixture, fit_mixture
from tests.llm.texts import (
    collect_by_id,
    document,
    documents,
    make_numbered_documents,
    prose,
    with_clashing_columns,
)
from tests.support import collect_rows

SOURCE_BY_LANG = {"aa": "web", "bb": "books", "cc": "news"}


@pytest.fixture(scope="module")
def docs(session):
    langs = ["aa"] * 7 + ["bb"] * 2 + ["cc"]
    rows = [
        document(n, prose(n, 20 + n % 30, lang), lang, SOURCE_BY_LANG[lang])
        for n, lang in enumerate(langs * 150)
    ]
    return documents(session, rows)


@pytest.fixture(scope="module")
def classifier(docs):
    return train_domain_classifier(docs, "source", rows_per_domain=100)


def expected_tokens(mixture) -> dict[str, float]:
    totals = Counter()
    for row in mixture.rates.collect():
        for domain, posterior in zip(mixture.domains, row.posteriors, strict=True):
            totals[domain] += row.n_rows * row.n_tokens * row.rate * posterior
    return dict(totals)


def test_posteriors_match_naive_bayes(spark):
    train_df = documents(
        spark,
        [document(1, "x x y", "p"), document(2, "y z", "q"), document(3, "z\tz", "q")],
    )
    actual = domain_posteriors(
        make_numbered_documents(spark, ["x  y new", None]),
        train_domain_classifier(train_df, "lang"),
    )
    p = 1 / 3 * (2.1 / 3.3) * (1.1 / 3.3)
    q = 2 / 3 * (0.1 / 4.3) * (1.1 / 4.3)
    assert collect_by_id(actual, "n_tokens", "posteriors") == {
        0: (3, pytest.approx([p / (p + q), q / (p + q)])),
        1: (0, pytest.approx([1 / 3, 2 / 3])),
    }


def test_expected_and_sampled_token_counts_match_targets(docs, classifier):
    weights = {"web": 0.4, "books": 0.35, "news": 0.25}
    mixture = fit_mixture(docs, classifier, weights, budget=1.0, max_rate=4.0)
    total = docs.select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert expected_tokens(mixture) == pytest.approx(
        {name: weight * total for name, weight in weights.items()}, rel=2e-3
    )
    sampled_fractions = (
        sample_mixture(docs, mixture)
        .groupBy("source")
        .agg(F.sum(F.size(F.split("text", " "))) / total)
    )
    assert dict(sampled_fractions.collect()) == pytest.approx(weights, abs=0.03)


def test_overlapping_domains_converge_within_rate_bounds(spark):
    train_df = documents(
        spark, [document(1, "x x x y y", "p"), document(2, "x x y y y", "q")]
    )
    docs = make_numbered_documents(
        spark,
        [" ".join("x" * n_x + "y" * (6 - n_x)) for n_x in range(7) for _ in range(3)],
    )
    mixture = fit_mixture(
        docs, train_domain_classifier(train_df, "lang"), {"p": 3, "q": 1}, budget=0.3
    )
    assert expected_tokens(mixture) == pytest.approx(
        {"p": 0.225 * 126, "q": 0.075 * 126}, rel=2e-3
    )
    min_rate, max_rate = mixture.rates.agg(F.min("rate"), F.max("rate")).first()
    assert min_rate == 0 < max_rate <= 1


def test_loss_for_infeasible_targets_matches_exact_bounded_least_squares(spark):
    train_df = documents(
        spark, [document(1, "x x x y y", "p"), document(2, "x x y y y", "q")]
    )
    docs = make_numbered_documents(spark, ["x x x x", "x x y", "x y y y"])
    classifier = train_domain_classifier(train_df, "lang")
    mixture = fit_mixture(docs, classifier, {"p": 9, "q": 1}, budget=0.6)
    tokens = np.array(
        [np.multiply(row.posteriors, row.n_tokens) for row in mixture.rates.collect()]
    ).T
    scale = tokens.sum(axis=1) ** -0.5
    targets = np.array(list(mixture.targets.values()))

    def loss(totals):
        return np.sum((scale * (totals - targets)) ** 2)

    # Enumerate active sets: each rate is at a bound or free, and the free rates solve unconstrained least squares.
    losses = []
    for assignment in product((0, 1, np.nan), repeat=3):
        is_free = np.isnan(assignment)
        rates = np.nan_to_num(np.array(assignment, float))
        rates[is_free] = np.linalg.lstsq(
            scale[:, None] * tokens[:, is_free], scale * (targets - tokens @ rates)
        )[0]
        losses.append(loss(tokens @ rates.clip(0, 1)))
    assert loss(np.array(list(expected_tokens(mixture).values()))) == pytest.approx(
        min(losses), rel=0.01
    )


def test_tied_posteriors_resolve_to_first_domain(spark):
    classifier = train_domain_classifier(
        documents(spark, [document(1, "x", "q"), document(2, "x", "p")]), "lang"
    )
    docs = make_numbered_documents(spark, ["x x", None])
    assigned = assign_copies(docs, fit_mixture(docs, classifier))
    assert collect_by_id(assigned, "domain", "posterior") == {
        0: ("p", 0.5),
        1: ("p", 0.5),
    }


def test_mixes_200_sources_without_broadcasting_model(spark):
    docs = documents(
        spark,
        [
            document(n, f"w{n % 200} " * 9 + "shared", source=f"s{n % 200:03}")
            for n in range(400)
        ],
    )
    classifier = train_domain_classifier(docs, "source")
    weights = {f"s{n:03}": 1 + n % 2 for n in range(200)}
    assert (
        "Broadcast"
        not in domain_posteriors(docs, classifier)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    mixture = fit_mixture(docs, classifier, weights, budget=0.6)
    assert expected_tokens(mixture) == pytest.approx(
        {name: 8 * weight for name, weight in weights.items()}, rel=2e-3
    )


def test_infeasible_target_uses_all_available_tokens_and_warns(
    docs, classifier, caplog
):
    mixture = fit_mixture(docs, classifier, {"web": 1, "news": 1}, budget=0.5)
    assert mixture.expected["news"] == pytest.approx(
        mixture.available["news"], rel=1e-2
    )
    assert mixture.expected["web"] == pytest.approx(mixture.targets["web"], rel=1e-2)
    assert mixture.expected["books"] < 0.01 * mixture.available["books"]
    assert "Expecting" in caplog.text


def test_default_weights_favour_small_domains_without_oversampling(docs, classifier):
    mixture = fit_mixture(docs, classifier)
    log_ratio = math.log(mixture.targets["web"] / mixture.targets["news"])
    assert log_ratio == pytest.approx(
        0.7 * math.log(mixture.available["web"] / mixture.available["news"])
    )
    wide_df = with_clashing_columns(docs)
    sampled = sample_mixture(wide_df, mixture)
    selected = assign_copies(wide_df, mixture).where("copies = 1")
    assert collect_rows(sampled) == collect_rows(
        wide_df.join(selected, "doc_id", "left_semi")
    )


def test_token_totals_include_duplicate_rows(spark, classifier):
    mixture = fit_mixture(
        documents(spark, [document(None, prose(1, 10))] * 3),
        classifier,
        {"web": 1},
        budget=0.5,
    )
    assert collect_rows(mixture.rates, "n_rows", "n_tokens") == {(3, 10): 1}
    assert mixture.expected["web"] == pytest.approx(15, rel=1e-2)


def test_rates_default_to_budget_without_labels(spark):
    docs = documents(spark, [document(1, "a b", None), document(2, None, None)])
    assigned = assign_copies(
        docs, fit_mixture(docs, train_domain_classifier(docs, "lang"), budget=1.0)
    )
    assert collect_by_id(assigned, "domain", "rate", "copies") == {
        1: (None, 1, 1),
        2: (None, 1, 1),
    }


def test_posteriors_plan_has_no_python_udfs(docs, classifier):
    plan = (
        domain_posteriors(docs, classifier)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_rejects_negative_weights(docs, classifier):
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(docs, classifier, {"web": 2, "news": -1})
