"""Match requests with their replies by correlation ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import Destination, queue
from queueframe.functions.times import MICROS_PER_MS, MICROS_PER_SECOND, floor_div
from queueframe.plans.extent import TimeCoverage
from queueframe.sources.tables import stream_table
from queueframe.streaming.job import MessageJob

QUOTE_REQUESTS = queue("quotes.request")
REPLY_TIMEOUT_SECONDS = 30

_MATCH_SCHEMA = "request_id string, replies bigint, first_reply struct<wait_us:bigint,reply_id:string>"


class ReplyMatcher(MessageJob):
    """Counts each request's correlated replies that arrive on another destination within the timeout.

    A stream-stream join would require a watermark and therefore drop late rows. Instead, the ledger
    also stores each message's destination and correlation ID. Each batch is joined with itself and
    with the ledger rows near its time range, so requests and replies can arrive out of order.
    """

    ledger_schema = "message_id string, queue string, correlation_id string"

    def __init__(
        self,
        messages: DataFrame,
        request_destination: Destination,
        folder: str | None = None,
        timeout_seconds: int = REPLY_TIMEOUT_SECONDS,
    ) -> None:
        candidates = messages.filter(
            request_destination.matches() | F.col("correlation_id").isNotNull()
        )
        super().__init__(
            candidates.select("message_id", "queue", "correlation_id", "enqueued_at"),
            folder,
        )
        self._is_request = request_destination.matches()
        self._timeout_us = timeout_seconds * MICROS_PER_SECOND
        self._matches = self._merge_table("matches", _MATCH_SCHEMA, _merge_matches)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        history = self.ledger.before(
            batch_id, TimeCoverage(batch, margin_us=self._timeout_us)
        )
        candidates = batch.withColumn("is_new", F.lit(True)).unionByName(
            history.withColumn("is_new", F.lit(False))
        )
        requests = batch.filter(self._is_request).selectExpr(
            "message_id AS request_id", "0L AS replies"
        )
        self._matches.merge(
            self._new_replies(candidates).unionByName(
                requests, allowMissingColumns=True
            ),
            batch_id,
        )

    def matches(self) -> DataFrame:
        """Return one row per request with its reply count and first reply (null if unanswered)."""
        wait_ms = f"first_reply.wait_us div {MICROS_PER_MS} AS wait_ms"
        return self._matches.read().selectExpr(
            "request_id", "replies", "first_reply.reply_id AS reply_id", wait_ms
        )

    def _new_replies(self, messages: DataFrame) -> DataFrame:
        """Return the request-reply pairs within the timeout where at least one side is new.

        Replies with the same timestamp are pre-aggregated, and the join key includes a timeout-sized time bucket.
        This bounds the rows per task, even when correlation IDs are heavily skewed toward one request.
        """
        time_bucket = floor_div("unix_micros(enqueued_at)", self._timeout_us + 1)
        requests = messages.filter(self._is_request).select(
            F.col("message_id").alias("request_id"),
            F.col("enqueued_at").alias("asked_at"),
            F.col("is_new").alias("new_request"),
            F.explode(F.array(time_bucket, time_bucket + 1)).alias("slot"),
        )
        replies = (
            messages.filter(~self._is_request)
            .groupBy(
                F.col("correlation_id").alias("request_id"), "enqueued_at", "is_new"
            )
            .agg(F.count("*").alias("replies"), F.min("message_id").alias("reply_id"))
        )
        pairs = requests.join(
            replies.withColumn("slot", time_bucket), ["request_id", "slot"]
        ).filter("is_new OR new_request")
        with_latency = pairs.withColumn(
            "wait_us", F.expr("unix_micros(enqueued_at) - unix_micros(asked_at)")
        )
        within_timeout = with_latency.filter(
            F.col("wait_us").between(0, self._timeout_us)
        )
        return within_timeout.selectExpr(
            "request_id", "replies", "struct(wait_us, reply_id) AS first_reply"
        )


def request_reply_match(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the answered and timed-out requests on the `quotes.request` queue."""
    return (
        ReplyMatcher(
            stream_table(spark, data_dir, "messages"), QUOTE_REQUESTS, work_dir
        )
        .catch_up()
        .matches()
    )


def _merge_matches(rows: DataFrame) -> DataFrame:
    return rows.groupBy("request_id").agg(
        F.expr("sum(replies) AS replies"), F.expr("min(first_reply) AS first_reply")
    )
