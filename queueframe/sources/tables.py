"""Read tables from a data directory that has one Parquet file or folder per table, named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queueframe.messages import ACK_SCHEMA, MESSAGE_SCHEMA
from queueframe.storage.file_stream import stream_files
from queueframe.storage.store import MessageStore

SCHEMAS = {
    "messages": MESSAGE_SCHEMA,
    "acks": ACK_SCHEMA,
    "rollbacks": "message_id string, client_id string, rolled_back_at timestamp, error_text string",
    "subscriptions": "session_id bigint, topic string, client_id string, started_at timestamp, stopped_at timestamp",
    "destinations": "queue string, retention_hours int, max_wait_ms bigint",
    "routes": "route_id bigint, from_queue string, jms_type string, to_topic string, to_queue string",
    "sink_rows": (
        "writer_id string, client_id string, call_no bigint, batch_id bigint, completed boolean, content string"
    ),
    "accounts": "account_id bigint, account_name string, tier string, version bigint",
    "outbox": (
        "outbox_id bigint, account_id bigint, event_type string, amount decimal(12,2), weight double, "
        "urgent boolean, due_on date, created_at timestamp, note string, tags array<string>, "
        "ship_to struct<city:string,zone:int>, digest binary, to_topic string, to_queue string"
    ),
    "events": "event_id bigint, user_id bigint, event_type string, props string",
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an entire table using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream a table in bounded micro-batches, including files added later."""
    return stream_files(spark, table_path(data_dir, table), SCHEMAS[table], max_files)


def open_store(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> MessageStore:
    """Open a store seeded with the data directory's `messages` and `acks`. New data is written under `root`."""
    return MessageStore(
        spark, root, table_path(data_dir, "messages"), table_path(data_dir, "acks")
    )
