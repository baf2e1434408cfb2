"""Message store that persists queues and topics as append-only tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queueframe.destinations import Destination, folder_name_column, folder_name
from queueframe.messages import (
    ACK_COLUMNS,
    ACK_SCHEMA,
    MESSAGE_SCHEMA,
    deduplicate_messages,
)
from queueframe.plans.copies import missing_rows
from queueframe.plans.extent import TimeCoverage
from queueframe.storage.ack_history import AckHistory
from queueframe.storage.append_table import AppendTable
from queueframe.storage.batch_marks import BatchMarkers
from queueframe.storage.compaction import (
    TARGET_FILE_BYTES,
    CompactingTable,
    CompactionResult,
)
from queueframe.storage.file_stream import fits_one_batch, stream_files
from queueframe.storage.files import HadoopFileSystem
from queueframe.storage.workspace import run_in_parallel, new_scratch_path

SUBSCRIPTION_SCHEMA = "topic string, client_id string, subscribed_at timestamp"

# Marker file that tells tasks writing directly to the message table that new files will no longer be read.
SEALED_MARKER = "_sealed"

# Partition for acknowledgements that span multiple destinations. They are too small to justify a shuffle.
_MULTI_DESTINATION_FOLDER = "several"

# Acknowledgements are subpartitioned by the arrival date of the latest message in each write.
# This subpartition is used when that date is unknown. It sorts after every date, so it is never pruned.
_ANY_DAY = "open"

# Indexing an acknowledgement export costs about as much as this many full scans.
_READS_PER_INDEX = 3

# `recorded_by` preserves each row's writer after compaction merges the `<writer>.<batch>` parts.
_STORED_ACK_SCHEMA = (
    f"{ACK_SCHEMA}, queue string, arrival_us bigint, recorded_by string"
)

# Columns that a sender may omit, mapped to their default SQL expressions.
_OPTIONAL_COLUMN_DEFAULTS = {
    "correlation_id": "string(NULL)",
    "jms_type": "string(NULL)",
    "body_kind": "'text'",
    "properties": "CAST(NULL AS map<string,string>)",
}
_SENDER_COLUMNS = ("queue", "content", *_OPTIONAL_COLUMN_DEFAULTS)


class MessageStore:
    """Stores messages, acknowledgements and subscriptions under one root, with a partition per destination.

    `message_history` and `ack_history` are paths to existing Parquet tables, such as a broker export.
    They are read in place as the store's oldest rows and are never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        message_history: str | None = None,
        ack_history: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root or new_scratch_path(spark, "store")
        self._message_history = message_history
        self._ack_history = ack_history and AckHistory(
            spark, ack_history, f"{self.root}/ack_index"
        )
        self._files = HadoopFileSystem(spark, self.root)
        self._messages = self._partitioned("messages", MESSAGE_SCHEMA, "destination")
        self._acks = self._partitioned(
            "acks", _STORED_ACK_SCHEMA, "destination", "until"
        )
        self._subscriptions = AppendTable(
            spark, f"{self.root}/subscriptions", SUBSCRIPTION_SCHEMA
        )
        # Messages that incomplete batches had already sent to the store that this one replaced.
        self._sent_elsewhere = AppendTable(
            spark, f"{self.root}/sent_elsewhere", MESSAGE_SCHEMA
        )

    @property
    def message_folder(self) -> str:
        """The fully qualified path of the message table, for tasks that write files to it directly."""
        return self._files.qualified(self._messages.path)

    def messages(self, destination: Destination | None = None) -> DataFrame:
        """Return stored rows for one or all destinations, including redeliveries and consumed messages."""
        df = self._messages.read(
            partitions=[destination.folder_pattern] if destination else None
        ).drop("destination")
        if self._message_history:
            df = (
                self.spark.read.schema(MESSAGE_SCHEMA)
                .parquet(self._message_history)
                .union(df)
            )
        return df.filter(destination.matches()) if destination else df

    def stream(
        self,
        destination: Destination | None = None,
        max_files: int | None = None,
        max_bytes: int | None = None,
    ) -> DataFrame:
        """Return `messages` as a streaming DataFrame: existing rows first, then new ones."""
        # The braces make the path a glob, which is allowed to match nothing until the first message arrives.
        path_glob = f"{self._messages.path}/destination={{{destination.folder_pattern if destination else '*'}}}"
        df = stream_files(
            self.spark, path_glob, MESSAGE_SCHEMA, max_files, max_bytes, nested=True
        )
        if self._message_history:
            df = stream_files(
                self.spark, self._message_history, MESSAGE_SCHEMA, max_files, max_bytes
            ).union(df)
        return df.filter(destination.matches()) if destination else df

    def acks(self, destination: Destination | None = None) -> DataFrame:
        """Return a snapshot of all acknowledgements for `destination`, possibly including others."""
        stored_acks = self._own_acks(destination).select(*ACK_COLUMNS)
        return (
            self._ack_history.read().union(stored_acks)
            if self._ack_history
            else stored_acks
        )

    def contents(self, destination: Destination | None = None) -> DataFrame:
        """Return deduplicated messages, flagged as `acknowledged` if any client has acknowledged them."""
        acked = (
            self.acks(destination)
            .selectExpr("message_id", "true AS acknowledged")
            .distinct()
        )
        return (
            deduplicate_messages(self.messages(destination))
            .join(acked, "message_id", "left")
            .fillna(False)
        )

    def ack_index_pays(
        self, batch_id: int, max_files: int | None = None, max_bytes: int | None = None
    ) -> bool:
        """Return whether indexing the acknowledgement export is cheaper than rescanning it, as of this batch."""
        history_path = self._message_history
        has_backlog = bool(history_path) and not fits_one_batch(
            self.spark, history_path, max_files, max_bytes
        )
        return batch_id >= _READS_PER_INDEX or has_backlog

    def acks_of(
        self,
        coverage: TimeCoverage,
        destination: Destination,
        except_writer: str | None = None,
        indexed: bool = False,
    ) -> DataFrame:
        """Return a superset of the acknowledgements for a micro-batch's stored messages, avoiding a full scan.

        Earlier date partitions are pruned, and files are skipped based on message arrival time. Export files are
        skipped only if `indexed` is set. Rows from the `<except_writer>.*` parts are excluded.
        For a small batch, the remaining rows are filtered to its message IDs before any shuffle.
        """
        part_filter = except_writer and (
            lambda part: not part.startswith(f"{except_writer}.")
        )
        stored_acks = self._own_acks(
            destination, part_filter, since=min(coverage.days(), default=_ANY_DAY)
        )
        if except_writer:
            stored_acks = stored_acks.filter(
                ~F.col("recorded_by").eqNullSafe(except_writer)
            )
        acks = stored_acks.filter(
            f"arrival_us IS NULL OR {coverage.covers('arrival_us')}"
        ).select(*ACK_COLUMNS)
        if not (history := self._ack_history):
            return coverage.narrow(acks)
        if indexed and not history.covers(self.messages(destination)):
            history.update(self.messages())
        return coverage.narrow(
            (history.near(coverage, destination) if indexed else history.read()).union(
                acks
            )
        )

    def subscriptions(self) -> DataFrame:
        """Return each durable subscription with its earliest `subscribed_at`."""
        grouped = self._subscriptions.read().groupBy("topic", "client_id")
        return grouped.agg(F.min("subscribed_at").alias("subscribed_at"))

    def subscriptions_version(self) -> int:
        """Return a version number that increases whenever subscriptions are recorded."""
        return len(self._subscriptions.parts())

    def subscribe(self, subscriptions: DataFrame, part: str | None = None) -> None:
        """Record durable subscriptions: `topic`, `client_id` and `subscribed_at`."""
        self._subscriptions.append(subscriptions, part)

    def land(
        self,
        messages: DataFrame,
        part: str | None = None,
        destination: Destination | None = None,
    ) -> None:
        """Append messages that already have IDs and timestamps. Writing a named part is idempotent.

        If all messages share one destination, pass it as `destination` to avoid a shuffle.
        """
        df = _with_defaults(messages, _OPTIONAL_COLUMN_DEFAULTS).withColumn(
            "destination", folder_name_column()
        )
        self._messages.append(df, part, _exact_destination_folders(destination))

    def seal(self) -> None:
        """Stop `ingest` tasks from acknowledging further messages before migrating to another store."""
        self._files.mark(f"{self._messages.path}/{SEALED_MARKER}")

    def hand_over(self, target: MessageStore) -> int:
        """Move completed `ingest` files to `target` and return the file count. Safe while `ingest` is running."""
        completed_files = self._files.glob(
            f"{self._messages.path}/destination=*/part=*/[!.]*.parquet"
        )
        for path in completed_files:
            self._files.move(
                path, "/".join([target._messages.path, *path.split("/")[-3:]])
            )
        return len(completed_files)

    def send(
        self,
        outgoing: DataFrame,
        destination: Destination | None = None,
        writer: str | None = None,
        batch_id: int = 0,
    ) -> bool:
        """Send one new message per row to `destination`, or to each row's `queue` if none is given.

        `content` is required; `correlation_id`, `jms_type`, `body_kind` and `properties` are optional.
        Passing a `writer` makes replays idempotent, even across restarts. A batch whose ID is at or
        below the writer's last completed one is skipped and False is returned. Retrying an incomplete
        batch writes only the missing rows.
        """
        if destination:
            if destination.is_wildcard:
                raise ValueError(f"Cannot send to the wildcard {destination.uri}")
            outgoing = outgoing.withColumn("queue", F.lit(destination.uri))
        outgoing = _with_defaults(outgoing, _OPTIONAL_COLUMN_DEFAULTS).select(
            *_SENDER_COLUMNS
        )
        attempt_id = uuid.uuid4().hex
        if writer is None:
            self._add(outgoing, destination, attempt_id)
            return True
        markers = self._marks(folder_name(writer))
        batch_key = f"{folder_name(writer)}.{batch_id}"
        if batch_id <= markers.last_completed():
            return False
        if markers.has_started(batch_id):
            outgoing = _find_unsent_messages(outgoing, self._sent(batch_key))
        markers.start(batch_id)
        self._add(outgoing, destination, f"{batch_key}.{attempt_id}")
        markers.complete(batch_id)
        return True

    def last_batch_id(self, writer: str) -> int:
        """Return the writer's highest completed batch ID, or -1 if there is none."""
        return self._marks(folder_name(writer)).last_completed()

    def adopt_writers(self, source: MessageStore) -> None:
        """Copy writer progress from `source` so that its writers can resume here without sending duplicates."""
        for name in source._files.names(f"{source.root}/writers/*"):
            source_markers = source._marks(name)
            target_markers = self._marks(name)
            for batch_id in source_markers.broken_off():
                self._sent_elsewhere.append(
                    source._sent(f"{name}.{batch_id}"), f"{name}.{batch_id}"
                )
                target_markers.start(batch_id)
            if (last_completed := source_markers.last_completed()) >= 0:
                target_markers.complete(last_completed)

    def acknowledge(
        self,
        messages: DataFrame,
        part: str | None = None,
        destination: Destination | None = None,
        within: TimeCoverage | None = None,
    ) -> None:
        """Record acknowledgements for messages identified by `message_id` and, if known, `queue`.

        `client_id` defaults to null and `acked_at` to the current time. Including `enqueued_at` lets `acks_of`
        skip the record for batches covering other time ranges. Passing `within`, which must cover all arrival
        times, also lets batches from later days prune the partition.
        """
        days = within.days() if within else [_ANY_DAY]
        if not days:
            return
        null_defaults = dict.fromkeys(
            ("queue", "client_id", "recorded_by"), "string(NULL)"
        )
        defaults = {
            **null_defaults,
            "acked_at": "current_timestamp()",
            "enqueued_at": "timestamp(NULL)",
        }
        acks = _with_defaults(messages, defaults).withColumn(
            "arrival_us", F.unix_micros("enqueued_at")
        )
        self._acks.append(
            acks,
            part,
            partition=[
                *(
                    _exact_destination_folders(destination)
                    or [_MULTI_DESTINATION_FOLDER]
                ),
                days[-1],
            ],
        )

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
        """Compact files added since the last compaction into files of about `file_bytes`, deduplicating messages.

        Nothing is purged, and concurrent reads and writes are safe. Batch readers switch to the new files immediately.
        Streams see the compacted rows as redeliveries and deduplicate them as usual. Parts written by an incomplete
        batch are not compacted until that batch completes.
        """
        markers_by_writer = {
            name: self._marks(name)
            for name in self._files.names(f"{self.root}/writers/*")
        }
        last_completed = {
            name: markers.last_completed()
            for name, markers in markers_by_writer.items()
        }

        def is_committed(part: str) -> bool:
            attempt_match = re.fullmatch(r"(.+)\.(\d+)\.[0-9a-f]{32}", part)
            return not attempt_match or int(attempt_match[2]) <= last_completed.get(
                attempt_match[1], -1
            )

        writer_col = F.expr(
            "coalesce(recorded_by, nullif(regexp_extract(part, '(.*)[.]', 1), ''))"
        )
        ack_columns = StructType.fromDDL(_STORED_ACK_SCHEMA).fieldNames()
        results = run_in_parallel(
            self.spark,
            lambda: self._messages.compact(
                ["message_id"], "enqueued_at", file_bytes, is_committed
            ),
            lambda: self._acks.compact(
                ack_columns,
                "arrival_us",
                file_bytes,
                from_part={"recorded_by": writer_col},
            ),
        )
        return CompactionResult(*map(sum, zip(*results, strict=True)))

    def superseded(self) -> list[str]:
        """Return paths replaced by compaction. Delete them only after in-flight reads and micro-batches finish."""
        return [*self._messages.superseded(), *self._acks.superseded()]

    def _add(
        self, outgoing: DataFrame, destination: Destination | None, part: str
    ) -> None:
        """Write rows as new messages, assigning IDs in the write task after the last shuffle.

        Tasks upstream of a shuffle are recomputed on executor loss. A retry may see its rows in a
        different order, so assigning IDs there could reuse one already written for another row.
        """
        rebalanced = outgoing if destination else outgoing.hint("rebalance", "queue")
        messages = _assign_message_ids(rebalanced).withColumn(
            "destination", folder_name_column()
        )
        self._messages.append(
            messages, part, _exact_destination_folders(destination), spread=False
        )

    def _own_acks(
        self,
        destination: Destination | None,
        predicate: Callable[[str], bool] | None = None,
        since: str | None = None,
    ) -> DataFrame:
        partitions = (
            [destination.folder_pattern, _MULTI_DESTINATION_FOLDER]
            if destination
            else None
        )
        days = since and {
            _ANY_DAY,
            *(day for day in self._acks.subpartitions(partitions) if day >= since),
        }
        acks = self._acks.read_with_part(
            partitions=partitions, wanted=predicate, subpartitions=days
        )
        return (
            acks.filter(F.col("queue").isNull() | destination.matches())
            if destination
            else acks
        )

    def _sent(self, key: str) -> DataFrame:
        """Return the messages written by all attempts of a batch, given its `<writer>.<batch>` key."""
        return (
            self._messages.read(parts=[f"{key}.*"])
            .drop("destination")
            .union(self._sent_elsewhere.read([key]))
        )

    def _partitioned(self, name: str, schema: str, *keys: str) -> CompactingTable:
        full_schema = ", ".join([schema, *(f"{key} string" for key in keys)])
        return CompactingTable(self.spark, f"{self.root}/{name}", full_schema, keys)

    def _marks(self, writer_folder: str) -> BatchMarkers:
        return BatchMarkers(self.spark, f"{self.root}/writers/{writer_folder}")


def _exact_destination_folders(destination: Destination | None) -> list[str]:
    return (
        [folder_name(destination.uri)]
        if destination and not destination.is_wildcard
        else []
    )


def _with_defaults(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    columns = set(df.columns)
    return df.selectExpr(
        "*",
        *(
            f"{value} AS {name}"
            for name, value in defaults.items()
            if name not in columns
        ),
    )


def _assign_message_ids(outgoing: DataFrame) -> DataFrame:
    """Add timestamps and an ID of the form `ID:<write>-<partition>:<sequence number>` without a shuffle."""
    max_rows_per_partition = 2**33
    sequence_expr = f"monotonically_increasing_id() % {max_rows_per_partition} + 1"
    return outgoing.selectExpr(
        "*",
        f"concat('ID:{uuid.uuid4().hex}-', spark_partition_id(), ':', {sequence_expr}) AS message_id",
        "current_timestamp() AS sent_at",
        "current_timestamp() AS enqueued_at",
    )


def _find_unsent_messages(outgoing: DataFrame, sent: DataFrame) -> DataFrame:
    expected, written = (
        df.select(*_SENDER_COLUMNS).withColumn(
            "properties", F.map_entries("properties")
        )
        for df in (outgoing, sent)
    )
    return missing_rows(expected, written).withColumn(
        "properties", F.map_from_entries("properties")
    )
