"""Send typed rows through a queue as JSON, which is lossless, unlike row text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queueframe.destinations import Destination, queue
from queueframe.functions.json_body import with_json_fields
from queueframe.functions.numbers import safe_sum
from queueframe.functions.times import JSON_TIME_FORMATS
from queueframe.sources.scan import read_queue
from queueframe.sources.tables import read_table
from queueframe.storage.store import MessageStore


def publish_json(df: DataFrame, store: MessageStore, destination: Destination) -> None:
    """Send each row as one JSON object."""
    store.send(
        df.select(F.to_json(F.struct("*"), JSON_TIME_FORMATS).alias("content")),
        destination,
    )


def parse_json_rows(envelopes: DataFrame, schema: StructType | str) -> DataFrame:
    """Deserialize the rows sent by `publish_json`. The read fails if a body does not match the schema."""
    parsed = F.from_json("content", schema, {**JSON_TIME_FORMATS, "mode": "FAILFAST"})
    return envelopes.select(parsed.alias("row")).select("row.*")


def json_round_trip(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Send the outbox through a queue as JSON, and deserialize its rows from the message bodies."""
    store = MessageStore(spark, store_dir)
    outbox = read_table(spark, data_dir, "outbox").drop("to_topic", "to_queue")
    publish_json(outbox, store, queue("outbox.json"))
    return parse_json_rows(read_queue(store, {"queue": "outbox.json"}), outbox.schema)


def land_scan_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run a minimal end-to-end pipeline: send events to a queue, read them back, and sum `k` per type."""
    store = MessageStore(spark, store_dir)
    events = read_table(spark, data_dir, "events")
    store.send(
        events.selectExpr("props AS content", "event_type AS jms_type"), queue("events")
    )
    parsed = with_json_fields(read_queue(store, {"queue": "events"}), "k bigint")
    return parsed.groupBy("jmsType").agg(
        F.count("*").alias("messages"), safe_sum("k").alias("total_k")
    )
