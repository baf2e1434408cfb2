"""Predict rollback risk for queue messages so that high-risk messages can be handled separately."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import ALL_QUEUES
from queueframe.functions.json_body import looks_like_json_object, with_json_object
from queueframe.functions.times import timestamp_literal
from queueframe.messages import IS_NOT_TEXT, deduplicate_messages
from queueframe.models.quality import report_quality
from queueframe.sources.tables import read_table, table_path
from queueframe.storage.append_table import AppendTable
from queueframe.storage.workspace import materialize, resolve_result_folder, save_once

NUM_FEATURES = 2**10
REGULARIZATION = 0.001
ITERATIONS = 25

_BODY_STATE = rf"""
    CASE WHEN {IS_NOT_TEXT} THEN 'not text'
         WHEN coalesce(content, '') = '' THEN 'empty'
         WHEN body IS NOT NULL THEN 'json'
         WHEN {looks_like_json_object()} THEN 'broken json'
         WHEN NOT content RLIKE '^\\s*[<\\[]' THEN 'plain'
         WHEN content RLIKE '(</\\w+>|\\])\\s*\\z' THEN 'closed'
         ELSE 'cut short' END"""
_FEATURE_EXPRESSIONS = {
    "destination": "queue",
    "type": "coalesce(lower(trim(jms_type)), '')",
    "body_state": _BODY_STATE,
    "size_class": "CAST(floor(log2(coalesce(octet_length(content), 0) + 1)) AS string)",
}


def extract_features(messages: DataFrame) -> DataFrame:
    """Return `message_id` and the categorical features, derived only from the message's own columns."""
    return with_json_object(messages).selectExpr(
        "message_id",
        *(f"{expr} AS {name}" for name, expr in _FEATURE_EXPRESSIONS.items()),
    )


def with_failure_label(messages: DataFrame, rollbacks: DataFrame) -> DataFrame:
    """Add the `failed` label: 1 if the message was ever rolled back, otherwise 0."""
    failed = rollbacks.selectExpr("message_id", "1D AS failed").distinct()
    return messages.join(failed, "message_id", "left").fillna(0, "failed")


def train(messages: DataFrame, rollbacks: DataFrame) -> PipelineModel:
    """Fit a logistic regression, aggregating identical examples into weighted rows to keep iterations cheap."""
    spark = messages.sparkSession
    weighted_examples = (
        with_failure_label(extract_features(messages), rollbacks)
        .groupBy(*_FEATURE_EXPRESSIONS, "failed")
        .agg(F.count("*").alias("weight"))
    )
    # One synthetic example per class keeps the fit well defined when the training data has only one class.
    prior = spark.range(2, numPartitions=1).selectExpr(
        *(f"'' AS {name}" for name in _FEATURE_EXPRESSIONS), "CAST(id AS double)", "1L"
    )
    hasher = FeatureHasher(
        numFeatures=NUM_FEATURES,
        inputCols=list(_FEATURE_EXPRESSIONS),
        outputCol="features",
    )
    classifier = LogisticRegression(
        labelCol="failed",
        weightCol="weight",
        regParam=REGULARIZATION,
        maxIter=ITERATIONS,
        standardization=False,
    )
    return PipelineModel(
        [
            hasher,
            classifier.fit(
                hasher.transform(materialize(weighted_examples.union(prior)))
            ),
        ]
    )


def score(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each message's `risk`, the predicted probability of a consumer failure."""
    return model.transform(extract_features(messages)).select(
        "message_id", vector_to_array("probability")[1].alias("risk")
    )


def compute_roc_auc(risks: DataFrame, rollbacks: DataFrame) -> float | None:
    """Return the exact ROC AUC, counting ties as half, or None unless both classes are present."""
    outcomes = materialize(
        with_failure_label(risks, rollbacks).groupBy("risk", "failed").count()
    )
    if outcomes.select("failed").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="failed", weightCol="count", numBins=0
    )
    return evaluator.evaluate(outcomes)


def rollback_risk_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: str = "2024-01-21",
) -> DataFrame:
    """Train on data available before the cutoff, save the model, and score all later queue messages."""
    input_paths = [table_path(data_dir, table) for table in ("messages", "rollbacks")]
    folder = resolve_result_folder(
        spark, work_dir, "rollback-risk", input_paths, cutoff
    )
    messages = read_table(spark, data_dir, "messages").filter(ALL_QUEUES.matches())
    rollbacks = read_table(spark, data_dir, "rollbacks")
    before_cutoff = F.col("enqueued_at") < timestamp_literal(cutoff)
    training_data = deduplicate_messages(
        messages.filter(before_cutoff)
    ), rollbacks.filter(F.col("rolled_back_at") < timestamp_literal(cutoff))
    save_once(spark, f"{folder}/model", lambda path: train(*training_data).save(path))
    risks = AppendTable(spark, f"{folder}/risks", "message_id string, risk double")
    risks.append(
        score(
            deduplicate_messages(messages.filter(~before_cutoff)),
            PipelineModel.load(f"{folder}/model"),
        ),
        "all",
    )
    report_quality(
        spark,
        folder,
        "Area under the ROC curve",
        compute_roc_auc(risks.read(), rollbacks),
    )
    return risks.read()
