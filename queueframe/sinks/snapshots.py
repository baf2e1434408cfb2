"""Snapshot-based change data capture: sync subscribers with a fully recomputed table by publishing only its changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queueframe.destinations import topic
from queueframe.functions.times import JSON_TIME_FORMATS, timestamp_literal
from queueframe.messages import deduplicate_messages
from queueframe.storage.batch_marks import BatchMarkers
from queueframe.storage.files import HadoopFileSystem
from queueframe.storage.store import MessageStore
from queueframe.storage.workspace import save_once


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes between two snapshots with the same columns: `op`, plus structs of the `key` and new `values`.

    `op` is `insert`, `update` or `delete`; `values` is null for deletes. Comparisons are null-safe, including on keys.
    """
    key = F.struct(*keys).alias("key")
    values = F.struct(*(name for name in new_df.columns if name not in keys))
    joined = old_df.select(key, values.alias("was")).join(
        new_df.select(key, values.alias("values")), "key", "full"
    )
    op = (
        F.when(F.col("was").isNull(), "insert")
        .when(F.col("values").isNull(), "delete")
        .otherwise("update")
    )
    return joined.filter(~F.col("was").eqNullSafe(F.col("values"))).select(
        op.alias("op"), "key", "values"
    )


class SnapshotPublisher:
    """Publishes to a topic the diff between each run's snapshot and the last published one, stored under `folder`.

    Each message is a JSON object of `run`, `op`, `key` and `values`, with the op as its type and the key as its
    correlation id. A snapshot is saved first and marked as published only after its changes are sent. If a run fails
    in between, the next call completes it from the saved snapshot without sending duplicate changes.
    """

    def __init__(
        self, store: MessageStore, topic_name: str, keys: Sequence[str], folder: str
    ) -> None:
        self.store = store
        self.destination = topic(topic_name)
        self.keys = list(keys)
        self._files = HadoopFileSystem(store.spark, folder)
        self._published = BatchMarkers(store.spark, folder)
        self._tables = self._files.qualified(f"{folder}/tables")

    def publish(self, snapshot: DataFrame, run: int) -> bool:
        """Publish a run's snapshot unless this or a later run is already published.

        The snapshot must have one row per key. Returns True if this call published the run.
        """
        if run > max(self._stored_runs(), default=-1):
            save_once(
                self.store.spark,
                f"{self._tables}/{run}",
                lambda folder: self._save(snapshot, folder),
            )
        pending_runs = [
            run_id
            for run_id in self._stored_runs()
            if run_id > self._published.last_completed()
        ]
        for run_id in pending_runs:
            self._send_changes(run_id)
            self._published.complete(run_id)
        return run in pending_runs

    def last_published(self) -> DataFrame | None:
        """Return the last published snapshot, or None before the first run."""
        run = self._published.last_completed()
        return (
            self.store.spark.read.parquet(f"{self._tables}/{run}") if run >= 0 else None
        )

    def superseded(self) -> list[str]:
        """Return the paths of superseded snapshots. They are never read again, so the caller can delete them."""
        last_run = self._published.last_completed()
        return [
            f"{self._tables}/{run}" for run in self._stored_runs() if run < last_run
        ]

    def _stored_runs(self) -> list[int]:
        return sorted(map(int, self._files.names(f"{self._tables}/[0-9]*")))

    def _save(self, snapshot: DataFrame, folder: str) -> None:
        if (previous := self.last_published()) is not None and dict(
            previous.dtypes
        ) != dict(snapshot.dtypes):
            raise ValueError(
                f"The table has the columns {snapshot.dtypes}, but subscribers know {previous.dtypes}"
            )
        # Build the plan without executing it, to reject non-comparable column types before the snapshot is saved.
        diff_snapshots(snapshot, snapshot, self.keys)
        snapshot.write.parquet(folder)
        saved = self.store.spark.read.schema(snapshot.schema).parquet(folder)
        if (
            duplicate := saved.groupBy(F.struct(*self.keys))
            .count()
            .filter("count > 1")
            .first()
        ):
            raise ValueError(f"The table has several rows for the key {duplicate[0]}")

    def _send_changes(self, run: int) -> None:
        new_df = self.store.spark.read.parquet(f"{self._tables}/{run}")
        old_df = self.last_published()
        changes = diff_snapshots(
            new_df.limit(0) if old_df is None else old_df, new_df, self.keys
        )
        outgoing = changes.select(
            F.to_json(
                F.struct(F.lit(run).alias("run"), *changes.columns), JSON_TIME_FORMATS
            ).alias("content"),
            F.to_json("key", JSON_TIME_FORMATS).alias("correlation_id"),
            F.col("op").alias("jms_type"),
        )
        self.store.send(outgoing, self.destination, writer=self._tables, batch_id=run)


def read_changes(
    messages: DataFrame, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Parse `SnapshotPublisher` messages using the table's schema into `run`, key columns, `op` and value columns."""
    key_schema = StructType([schema[name] for name in keys])
    value_schema = StructType([field for field in schema if field.name not in keys])
    body_schema = (
        StructType()
        .add("run", "integer")
        .add("op", "string")
        .add("key", key_schema)
        .add("values", value_schema)
    )
    parsed = deduplicate_messages(messages).select(
        F.from_json("content", body_schema, JSON_TIME_FORMATS).alias("change")
    )
    return parsed.select("change.run", "change.key.*", "change.op", "change.values.*")


def open_balances(outbox: DataFrame, day: date) -> DataFrame:
    """Return each account's count of `items` created before `day` and due on or after it, with their `total` amount."""
    is_open = (F.col("created_at") < timestamp_literal(day.isoformat())) & (
        F.col("due_on") >= day
    )
    open_items = outbox.filter(F.col("account_id").isNotNull() & is_open)
    return open_items.groupBy("account_id").agg(
        F.count("*").alias("items"), F.sum("amount").alias("total")
    )
