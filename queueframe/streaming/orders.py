"""Streaming jobs for the order and payment queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import Destination, topic
from queueframe.functions.json_body import with_json_fields
from queueframe.functions.numbers import WIDE_INTEGER
from queueframe.functions.row_text import row_text
from queueframe.functions.times import utc_day
from queueframe.messages import IS_TEXT
from queueframe.options import Options
from queueframe.payloads.checked import IS_INVALID, IS_VALID, with_validated_fields
from queueframe.payloads.orders import ORDERS, PAYMENTS
from queueframe.plans.lookups import salted_join
from queueframe.plans.narrowing import prefilter_by_keys
from queueframe.sources.tables import open_store, read_table, stream_table
from queueframe.storage.quarantine import QUARANTINE_COLUMNS
from queueframe.storage.store import MessageStore
from queueframe.storage.workspace import run_in_parallel, new_scratch_path
from queueframe.streaming.job import MessageJob
from queueframe.streaming.receiver import PendingMessageJob

ORDER_FIELDS = "order_id bigint, account_id bigint, total_cents bigint, currency string"
ENRICHED_ORDERS = topic("orders.enriched")

_MATCH_SCHEMA = (
    "order_id bigint, first_order struct<enqueued_at:timestamp,message_id:string,total_cents:bigint>, "
    f"payments bigint, paid_cents {WIDE_INTEGER}"
)


class OrderIngest(PendingMessageJob):
    """Ingests JSON orders into the day-partitioned `orders` table, acknowledging them once written or quarantined."""

    def __init__(
        self, store: MessageStore, options: Options, folder: str | None = None
    ) -> None:
        super().__init__(store, options, folder)
        self.orders = self._append_table(
            "orders", f"message_id string, {ORDER_FIELDS}, day date", ["day"]
        )

    def refine(self, messages: DataFrame) -> DataFrame:
        has_required_fields = "order_id IS NOT NULL AND account_id IS NOT NULL AND total_cents IS NOT NULL"
        return with_validated_fields(
            messages.select(*QUARANTINE_COLUMNS), ORDER_FIELDS, has_required_fields
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            self.spark,
            lambda: self.orders.append(
                batch.filter(IS_VALID).withColumn("day", utc_day("enqueued_at")),
                batch_id,
            ),
            lambda: self.quarantine.add(
                batch.filter(IS_INVALID), F.col("reason"), batch_id
            ),
        )
        self._acknowledge(batch, batch_id)

    def statuses(self) -> DataFrame:
        """Return the union of ingested and quarantined orders; `status` is `ok` or the quarantine reason."""
        valid = self.orders.read()
        rejected = self.quarantine.read().select(
            "message_id",
            F.col("reason").alias("status"),
            utc_day("enqueued_at").alias("day"),
        )
        all_orders = valid.withColumn("status", F.lit("ok")).unionByName(
            rejected, allowMissingColumns=True
        )
        return all_orders.select("message_id", "status", *valid.columns[1:])


class OrderEnricher(MessageJob):
    """Publishes each order with its account name and tier, using the order's message ID as the correlation ID."""

    def __init__(
        self,
        orders: DataFrame,
        accounts: DataFrame,
        store: MessageStore,
        target: Destination,
        folder: str | None = None,
    ) -> None:
        super().__init__(orders.select(*QUARANTINE_COLUMNS), folder)
        self.store = store
        self.target = target
        self._accounts = accounts.select("account_id", "account_name", "tier")

    def refine(self, messages: DataFrame) -> DataFrame:
        return with_validated_fields(
            messages, "order_id bigint, account_id bigint", "order_id IS NOT NULL"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        valid_orders = batch.filter(IS_VALID)
        order_count = valid_orders.count()
        accounts = prefilter_by_keys(
            self._accounts, "account_id", valid_orders.select("account_id"), order_count
        )
        enriched = salted_join(
            valid_orders, accounts, ["account_id"], "message_id", "left", order_count
        )
        body = row_text(enriched, "order_id", "account_id", "account_name", "tier")
        outgoing = enriched.select(
            body.alias("content"), F.col("message_id").alias("correlation_id")
        )
        run_in_parallel(
            self.spark,
            lambda: self.store.send(outgoing, self.target, self.writer, batch_id),
            lambda: self.quarantine.add(
                batch.filter(IS_INVALID), F.col("reason"), batch_id
            ),
        )


class PaymentMatcher(MessageJob):
    """Reconciles each order's total with its payments, regardless of arrival order or lateness."""

    def __init__(self, messages: DataFrame, folder: str | None = None) -> None:
        orders_and_payments = messages.filter(
            ORDERS.matches() | PAYMENTS.matches()
        ).filter(IS_TEXT)
        super().__init__(
            orders_and_payments.select("message_id", "queue", "content", "enqueued_at"),
            folder,
        )
        self._matches = self._merge_table("matches", _MATCH_SCHEMA, _merge_matches)

    def refine(self, messages: DataFrame) -> DataFrame:
        parsed = with_json_fields(
            messages, "order_id bigint, total_cents bigint, paid_cents bigint"
        )
        cents = F.when(ORDERS.matches(), F.col("total_cents")).otherwise(
            F.col("paid_cents")
        )
        return parsed.select(
            "message_id",
            "enqueued_at",
            "order_id",
            ORDERS.matches().alias("is_order"),
            cents.alias("cents"),
        ).dropna()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updates = batch.selectExpr(
            "order_id",
            "IF(is_order, struct(enqueued_at, message_id, cents AS total_cents), NULL) AS first_order",
            "IF(is_order, 0L, 1L) AS payments",
            f"CAST(IF(is_order, 0, cents) AS {WIDE_INTEGER}) AS paid_cents",
        )
        self._matches.merge(updates, batch_id)

    def matches(self) -> DataFrame:
        """Return one row per order ID with its status: `no_order`, `unpaid`, `short`, `paid` or `over`."""
        status = (
            "CASE WHEN total_cents IS NULL THEN 'no_order' WHEN payments = 0 THEN 'unpaid' "
            "WHEN paid_cents < total_cents THEN 'short' WHEN paid_cents = total_cents THEN 'paid' ELSE 'over' END"
        )
        df = self._matches.read().withColumn(
            "total_cents", F.col("first_order.total_cents")
        )
        return df.selectExpr(
            "order_id",
            "total_cents",
            "payments",
            "try_cast(paid_cents AS bigint) AS paid_cents",
            f"{status} AS status",
        )


def order_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consume the `orders` queue and return the ingestion status of each pending message."""
    folder = work_dir or new_scratch_path(spark, "order-ingest")
    store = open_store(spark, data_dir, f"{folder}/store")
    return (
        OrderIngest(store, {"queue": ORDERS.name, "acknowledge": True}, folder)
        .catch_up()
        .statuses()
    )


def order_enrich_publish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enrich the `orders` queue from the `accounts` table and return the messages published to `orders.enriched`."""
    folder = work_dir or new_scratch_path(spark, "order-enrich")
    store = MessageStore(spark, f"{folder}/store")
    orders = stream_table(spark, data_dir, "messages").filter(ORDERS.matches())
    OrderEnricher(
        orders, read_table(spark, data_dir, "accounts"), store, ENRICHED_ORDERS, folder
    ).catch_up()
    return store.messages(ENRICHED_ORDERS).selectExpr(
        "correlation_id AS correlationId", "content", "queue"
    )


def order_payment_match(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile the `orders` and `payments` queues to find unpaid orders and unmatched payments."""
    return (
        PaymentMatcher(stream_table(spark, data_dir, "messages"), work_dir)
        .catch_up()
        .matches()
    )


def _merge_matches(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(
        F.expr("min(first_order) AS first_order"),
        F.expr("sum(payments) AS payments"),
        F.expr("sum(paid_cents) AS paid_cents"),
    )
