"""Forward messages to other destinations using a table of routing rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queueframe.messages import IS_TEXT, properties
from queueframe.operators.routes import RULE_APPLIES, build_forwarding_rules
from queueframe.plans.lookups import LookupTable
from queueframe.sources.tables import read_table, stream_table
from queueframe.storage.store import MessageStore
from queueframe.storage.workspace import materialize, new_scratch_path
from queueframe.streaming.job import MessageJob


class ContentRouter(MessageJob):
    """Copies each text message, with its body and headers, once to every target of a matching rule.

    Each copy stores its source message ID in the `routed_from` property and is never routed again,
    even if the router reads from and writes to the same store.
    """

    def __init__(
        self,
        messages: DataFrame,
        routes: DataFrame,
        store: MessageStore,
        folder: str | None = None,
    ) -> None:
        columns = (
            "message_id",
            "queue",
            "content",
            "correlation_id",
            "jms_type",
            "enqueued_at",
        )
        originals = messages.filter(
            f"{IS_TEXT} AND properties.routed_from IS NULL"
        ).select(*columns)
        sources = LookupTable(routes.selectExpr("from_queue AS queue"), "queue")
        # Filtering out destinations with no rule is only an optimization, so it is not worth a shuffle by destination.
        super().__init__(
            (
                sources.join(originals, "message_id", "left_semi")
                if sources.is_small
                else originals
            ),
            folder,
        )
        self.store = store
        self._rules = LookupTable(materialize(build_forwarding_rules(routes)), "queue")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        routed = self._rules.join(batch, "message_id").filter(RULE_APPLIES)
        outgoing = routed.select(
            routed.target.alias("queue"),
            "content",
            "correlation_id",
            "jms_type",
            properties(routed_from="message_id"),
        )
        self.store.send(outgoing, writer=self.writer, batch_id=batch_id)


def content_router(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route all messages using the `routes` table and return the forwarded copies."""
    folder = work_dir or new_scratch_path(spark, "content-router")
    store = MessageStore(spark, f"{folder}/store")
    messages = stream_table(spark, data_dir, "messages")
    routes = read_table(spark, data_dir, "routes")
    ContentRouter(messages, routes, store, folder).catch_up()
    return store.messages().selectExpr(
        "properties.routed_from AS source_id",
        "queue",
        "content",
        "correlation_id",
        "jms_type",
    )
