"""Tests that salted joins match regular joins and distribute skewed keys across tasks."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from queueframe.models import message_types
from queueframe.plans.lookups import LookupTable, salted_join
from tests.support import frame, collect_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half of the rows have key 1 and a quarter have a null key."""
    return spark.range(400).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN NULL WHEN 3 THEN id ELSE 1 END AS key"
    )


@pytest.fixture
def table(spark):
    return frame(
        spark,
        [(1, "a"), (1, "a"), (1, "b"), (3, None), (None, "c"), (2, "d")],
        "key int, value string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(rows, table, nothing_is_small, how):
    assert collect_rows(
        LookupTable(table, "key").join(rows, "id", how)
    ) == collect_rows(rows.join(table, "key", how))


def test_salted_join_distributes_skewed_keys_without_aqe(
    spark, rows, table, nothing_is_small, request
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    request.addfinalizer(lambda: spark.conf.set("spark.sql.adaptive.enabled", "true"))
    joined_df = salted_join(rows, table.filter("value = 'b'"), ["key"], "id", "left")
    rows_per_partition = collect_rows(joined_df.select(F.spark_partition_id()))
    assert sum(rows_per_partition.values()) == 400
    assert max(rows_per_partition.values()) < 100


def test_is_small_uses_byte_size_not_row_count(spark, table):
    assert LookupTable(table, "key").is_small
    assert LookupTable(table.limit(0), "key").is_small
    for value_expr in ("repeat('x', 1000000)", "array(repeat('x', 1000000))"):
        assert not LookupTable(
            spark.range(20).selectExpr("id", f"{value_expr} AS value"), "id"
        ).is_small


def test_salted_join_rejects_full_outer_join(rows, table):
    with pytest.raises(ValueError, match="full join"):
        salted_join(rows, table, ["key"], "id", "full")


def test_predicted_types_match_reference_naive_bayes(spark, folder):
    rng = random.Random(0)
    smoothing = message_types.SMOOTHING

    def generate_body() -> str:
        rare_fields = [f"f{rng.randrange(90)}" for _ in range(rng.randrange(3))]
        fields = rng.sample("abcde", rng.randrange(4)) + rare_fields
        return "{" + ", ".join(f'"{field}": 1' for field in fields) + "}"

    train_df = frame(
        spark,
        [(generate_body(), f"t{rng.randrange(30)}") for _ in range(120)],
        "content string, jms_type string",
    )
    holdout_df = frame(
        spark,
        [*((n, generate_body()) for n in range(300)), (300, "unheard ?")],
        "id int, content string",
    )
    label_counts = Counter()
    token_counts = defaultdict(Counter)
    for label, tokens in train_df.select(
        "jms_type", message_types.body_tokens()
    ).collect():
        label_counts[label] += 1
        token_counts[label].update(tokens)
    vocabulary = set().union(*token_counts.values())

    def predict_label(tokens: list[str]) -> str:
        known_tokens = [token for token in set(tokens) if token in vocabulary]

        def sort_key(label: str) -> tuple[float, str]:
            total = token_counts[label].total() + smoothing * len(vocabulary)
            log_likelihoods = (
                math.log((token_counts[label][token] + smoothing) / total)
                for token in known_tokens
            )
            return (
                -round(math.log(label_counts[label]) + sum(log_likelihoods), 9),
                label,
            )

        return min(
            (
                label
                for label in label_counts
                if not known_tokens or token_counts[label].keys() & known_tokens
            ),
            key=sort_key,
        )

    expected = {
        row.id: predict_label(row.tokens)
        for row in holdout_df.select("id", message_types.body_tokens()).collect()
    }
    message_types.train(train_df, folder)
    assert (
        dict(collect_rows(message_types.predict(holdout_df, folder)).keys()) == expected
    )
