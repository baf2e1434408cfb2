"""Predict message types from bodies so that untyped messages can be routed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.functions.times import timestamp_literal
from queueframe.messages import IS_TEXT, deduplicate_messages
from queueframe.models.quality import report_quality
from queueframe.plans.lookups import LookupTable
from queueframe.sources.tables import read_table, table_path
from queueframe.storage.append_table import AppendTable
from queueframe.storage.workspace import (
    materialize,
    materialize_counted,
    resolve_result_folder,
    save_once,
)

SMOOTHING = 0.01
# Tokens that occur in more types than this are common. This affects the search strategy, not the predictions.
RARE_TYPES = 8

# Matches field names, tag names and punctuation runs. Other words and numbers are values and are ignored.
_STRUCTURE_TOKEN_PATTERN = r'[\p{L}_][\p{L}\p{N}_.-]*+(?="\s*:|=)|</?+[\p{L}_][\p{L}\p{N}_.-]*+|[^\p{L}\p{N}\s]++'
_LEADING_WORD_PATTERN = r"^\s*+(\p{L}*+)"


def body_tokens() -> Column:
    """Extract token features from the full body: field names, tags, punctuation and the leading word."""
    leading_token = F.concat(
        F.lit("^"), F.regexp_extract("content", _LEADING_WORD_PATTERN, 1)
    )
    structure_tokens = F.array_distinct(
        F.regexp_extract_all("content", F.lit(_STRUCTURE_TOKEN_PATTERN), 0)
    )
    return F.array_append(structure_tokens, leading_token).alias("tokens")


def train(labelled: DataFrame, folder: str) -> None:
    """Fit naive Bayes to `content` and `jms_type`, and save it as two tables. No types or tokens are pruned.

    `counts` holds message counts per token and type, and `types` holds message and token totals per type.
    """
    examples = materialize(
        labelled.groupBy(body_tokens(), "jms_type").agg(F.count("*").alias("messages"))
    )
    tokens = examples.select("jms_type", "messages", F.explode("tokens").alias("token"))
    tokens.groupBy("token", "jms_type").agg(F.sum("messages").alias("n")).write.parquet(
        f"{folder}/counts"
    )
    totals = F.expr("sum(messages) AS messages"), F.expr(
        "sum(messages * size(tokens)) AS n_tokens"
    )
    examples.groupBy("jms_type").agg(*totals).write.parquet(f"{folder}/types")


def predict(messages: DataFrame, folder: str) -> DataFrame:
    """Add `predicted_type` using a saved model and drop `content`. Predictions depend only on the body.

    Selects the most likely type that shares a token with the body, breaking ties by name. Bodies with no known
    tokens get the most frequent type, or null if the model is empty. Each distinct token set is scored once.
    """
    spark = messages.sparkSession
    counts, types = (
        spark.read.parquet(f"{folder}/{table}") for table in ("counts", "types")
    )
    default_type = types.selectExpr(
        "min_by(jms_type, struct(-messages, jms_type))"
    ).first()[0]
    tokenized = messages.select("*", body_tokens()).drop("content")
    id_columns = {
        "shape": F.xxhash64(F.array_sort("tokens")),
        "_row": F.monotonically_increasing_id(),
    }
    with_ids = materialize(tokenized.withColumns(id_columns))
    tokens = with_ids.select("shape", F.explode("tokens").alias("token")).distinct()
    prediction_lookup = LookupTable(
        materialize(_predict_shape_types(tokens, counts, types)), "shape"
    )
    predictions = prediction_lookup.join(with_ids.drop("tokens"), "_row", "left").drop(
        *id_columns
    )
    return predictions.withColumn(
        "predicted_type",
        F.coalesce("predicted_type", F.lit(default_type).cast("string")),
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return exact-match accuracy over labelled messages, or None if there are none."""
    return (
        predictions.filter("jms_type IS NOT NULL")
        .selectExpr("avg(IF(jms_type = predicted_type, 1D, 0D))")
        .first()[0]
    )


def message_type_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: str = "2024-01-21",
) -> DataFrame:
    """Train on messages before the cutoff, save the model, and predict the types of all later messages."""
    folder = resolve_result_folder(
        spark, work_dir, "message-types", [table_path(data_dir, "messages")], cutoff
    )
    text_messages = read_table(spark, data_dir, "messages").filter(
        f"{IS_TEXT} AND content IS NOT NULL"
    )
    before_cutoff = F.col("enqueued_at") < timestamp_literal(cutoff)
    labelled = deduplicate_messages(
        text_messages.filter(before_cutoff).filter("jms_type IS NOT NULL")
    )
    save_once(spark, f"{folder}/model", partial(train, labelled))
    holdout = deduplicate_messages(text_messages.filter(~before_cutoff)).select(
        "message_id", "jms_type", "content"
    )
    predictions = AppendTable(
        spark,
        f"{folder}/predictions",
        "message_id string, jms_type string, predicted_type string",
    )
    predictions.append(predict(holdout, f"{folder}/model"), "all")
    report_quality(spark, folder, "Accuracy", accuracy(predictions.read()))
    return predictions.read().drop("jms_type")


def _predict_shape_types(
    tokens: DataFrame, counts: DataFrame, types: DataFrame
) -> DataFrame:
    """Return the `predicted_type` for each `shape` with at least one known `token`.

    Joining on a common token, such as a brace, would pair every shape with every type. Instead, shapes with the same
    common tokens and known-token count form a profile, which is scored once. A rare token can only raise a type's
    score, so the only candidates are the profile's best type and the few types that share a rare token with the shape.
    """
    vocab, vocab_size = materialize_counted(
        counts.groupBy("token").agg((F.count("*") > RARE_TYPES).alias("common"))
    )
    count_lookup = LookupTable(counts, "token")
    type_lookup = LookupTable(types, "jms_type")
    # The baseline scores every known token as unseen for the type; the gain corrects for those seen in training.
    gain = F.sum(F.log1p(F.col("n") / SMOOTHING))
    unseen_log_prob = F.log(SMOOTHING / (F.col("n_tokens") + SMOOTHING * vocab_size))
    log_likelihood = F.round(
        F.log("messages") + F.col("n_known") * unseen_log_prob + F.col("gain"), 9
    )
    choice = F.struct((-log_likelihood).alias("cost"), "jms_type").alias("choice")

    known_tokens = materialize(LookupTable(vocab, "token").join(tokens, "shape"))
    common_tokens = F.expr(
        "array_sort(collect_list(IF(common, token, NULL))) AS tokens"
    )
    shape_features = known_tokens.groupBy("shape").agg(
        F.count("*").alias("n_known"), common_tokens
    )
    shapes = materialize(
        shape_features.withColumn("profile", F.xxhash64("n_known", "tokens"))
    )
    profiles = shapes.select(
        "profile", "n_known", F.explode("tokens").alias("token")
    ).distinct()
    by_profile_type = count_lookup.join(profiles, "profile").groupBy(
        "profile", "n_known", "jms_type"
    )
    profile_gains = materialize(by_profile_type.agg(gain.alias("gain")))
    best_per_profile = materialize(
        type_lookup.join(profile_gains, "profile")
        .groupBy("profile")
        .agg(F.min(choice).alias("choice"))
    )

    rare_gains = (
        count_lookup.join(known_tokens.filter("NOT common"), "shape")
        .groupBy("shape", "jms_type")
        .agg(gain.alias("own_gain"))
    )
    shapes = shapes.drop("tokens")
    gain_lookup = LookupTable(profile_gains.drop("n_known"), "profile", "jms_type")
    rare_candidates = gain_lookup.join(
        rare_gains.join(shapes, "shape"), "shape", "left"
    )
    rare_candidates = type_lookup.join(
        rare_candidates.withColumn("gain", F.expr("own_gain + coalesce(gain, 0)")),
        "shape",
    )
    profile_candidates = LookupTable(best_per_profile, "profile").join(shapes, "shape")
    candidates = rare_candidates.select("shape", choice).union(
        profile_candidates.select("shape", "choice")
    )
    return candidates.groupBy("shape").agg(
        F.min("choice").jms_type.alias("predicted_type")
    )
