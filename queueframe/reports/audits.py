"""Audits for lost, out-of-order and duplicate message deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import ALL_QUEUES
from queueframe.functions.row_text import row_text
from queueframe.messages import (
    ENVELOPE_SOURCES,
    IS_TEXT,
    select_message_metadata,
    deduplicate_messages,
)
from queueframe.payloads.bracketed import INVOICE_RELAY
from queueframe.payloads.invoices import INVOICES
from queueframe.plans.running import RunningAggregate, with_running_aggregates
from queueframe.sources.tables import read_table
from queueframe.storage.workspace import materialize

_SEQUENCE_SUFFIX_PATTERN = r":[0-9]{1,18}\z"


def find_ack_anomalies(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Return one row per acknowledged message id and anomaly found.

    The findings are `unknown_message`, `before_arrival`, `repeated` (by the same client) and
    `several_clients` (queues only). All anonymous clients are treated as a single client.
    """
    per_client = (
        acks.distinct()
        .groupBy("message_id", "client_id")
        .agg(F.expr("count(*) AS acks"), F.expr("min(acked_at) AS first_at"))
    )
    per_message = per_client.groupBy("message_id").agg(
        F.expr("sum(acks) AS ack_count"),
        F.expr("count(*) AS clients"),
        F.expr("min(first_at) AS first_at"),
    )
    checks = {
        "unknown_message": F.col("queue").isNull(),
        "before_arrival": F.expr("first_at < enqueued_at"),
        "repeated": F.expr("ack_count > clients"),
        "several_clients": ALL_QUEUES.matches() & F.expr("clients > 1"),
    }
    findings = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    known_messages = deduplicate_messages(
        messages.select("message_id", "queue", "enqueued_at")
    )
    return per_message.join(known_messages, "message_id", "left").select(
        "message_id", F.explode(findings).alias("finding"), "ack_count"
    )


def find_sequence_gaps(messages: DataFrame) -> DataFrame:
    """Count the `missing` message id sequence numbers and out-of-order (`overtaken`) messages per producer."""
    digits = "substring_index(message_id, ':', -1)"
    sequenced = messages.filter(
        F.col("message_id").rlike(_SEQUENCE_SUFFIX_PATTERN)
    ).selectExpr(
        f"left(message_id, length(message_id) - length({digits}) - 1) AS producer",
        f"CAST({digits} AS bigint) AS number",
        f"length({digits}) AS width",
        "enqueued_at",
    )
    # Break arrival time ties by sequence number, so simultaneous messages are not counted as out of order.
    # `width` prevents ids that differ only in leading zeros from being deduplicated.
    with_running_max = with_running_aggregates(
        sequenced,
        ["producer"],
        highest=RunningAggregate("max", "number", ["enqueued_at", "number"]),
    )
    return with_running_max.groupBy("producer").agg(
        F.expr("count(*) AS messages"),
        F.expr("min(number) AS first_no"),
        F.expr("max(number) AS last_no"),
        F.expr("max(number) - min(number) + 1 - count(DISTINCT number) AS missing"),
        F.expr("count_if(highest > number) AS overtaken"),
    )


def reconcile(sources: DataFrame, relayed: DataFrame) -> DataFrame:
    """Classify source text messages as `lost`, `once` or `repeated`, and unmatched relayed ones as `unexpected`.

    Bodies are matched by SHA-256 digest, so only the digests are shuffled.
    """
    expected_body = row_text(sources, *ENVELOPE_SOURCES.values())
    expected = materialize(
        select_message_metadata(
            sources.filter(IS_TEXT), F.sha2(expected_body, 256).alias("digest")
        )
    )
    actual = materialize(
        select_message_metadata(
            relayed.filter(IS_TEXT), F.sha2("content", 256).alias("digest")
        )
    )
    statuses = expected.join(
        actual.groupBy("digest").count(), "digest", "left"
    ).selectExpr(
        "message_id",
        "CASE WHEN count IS NULL THEN 'lost' WHEN count = 1 THEN 'once' ELSE 'repeated' END AS status",
        "coalesce(count, 0) AS copies",
    )
    return statuses.union(
        actual.join(expected, "digest", "left_anti").selectExpr(
            "message_id", "'unexpected'", "1L"
        )
    )


def failed_messages(
    rollbacks: DataFrame, messages: DataFrame, acks: DataFrame
) -> DataFrame:
    """Return each known rolled-back message with its `queue`, `failures` count, and whether it later `recovered`."""
    by_message = rollbacks.distinct().groupBy("message_id")
    failures = by_message.agg(
        F.expr("count(*) AS failures"), F.expr("max(rolled_back_at) AS failed_at")
    )
    message_queues = deduplicate_messages(messages.select("message_id", "queue"))
    last_ack = acks.groupBy("message_id").agg(F.max("acked_at").alias("acked_at"))
    outcomes = failures.join(message_queues, "message_id").join(
        last_ack, "message_id", "left"
    )
    return outcomes.selectExpr(
        "message_id", "queue", "failures", "(acked_at > failed_at) IS TRUE AS recovered"
    )


def summarize_rollback_errors(
    rollbacks: DataFrame, messages: DataFrame, acks: DataFrame
) -> DataFrame:
    """Count failed deliveries, affected messages and messages later acknowledged, per queue and error kind.

    The error kind is the first line of the error text, with each run of digits replaced by `#`.
    """
    error_kind = r"coalesce(regexp_replace(substring_index(error_text, '\n', 1), '[0-9]+', '#'), '(none)') AS error_kind"
    failures = (
        rollbacks.distinct()
        .groupBy("message_id", F.expr(error_kind))
        .agg(F.count("*").alias("failures"))
    )
    outcomes = failed_messages(rollbacks, messages, acks).drop("failures")
    by_error_kind = failures.join(outcomes, "message_id").groupBy("queue", "error_kind")
    return by_error_kind.agg(
        F.expr("sum(failures) AS failures"),
        F.expr("count(*) AS messages"),
        F.expr("count_if(recovered) AS recovered"),
    )


def ack_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all acknowledgement anomalies."""
    return find_ack_anomalies(
        read_table(spark, data_dir, "messages"), read_table(spark, data_dir, "acks")
    )


def producer_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost and out-of-order messages per producer."""
    return find_sequence_gaps(read_table(spark, data_dir, "messages"))


def relay_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the relay from the `invoices` queue to the `invoices.relay` topic end to end."""
    messages = read_table(spark, data_dir, "messages")
    return reconcile(
        messages.filter(INVOICES.matches()), messages.filter(INVOICE_RELAY.matches())
    )


def rollback_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery errors per destination, and how many of the affected messages later recovered."""
    return summarize_rollback_errors(
        *(
            read_table(spark, data_dir, table)
            for table in ("rollbacks", "messages", "acks")
        )
    )
