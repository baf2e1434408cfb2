"""Publish rows to a live broker. The broker shares no transaction with Spark, so a retried task resends its rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queueframe.broker.batches import BatchSender
from queueframe.broker.client import Broker, Provider
from queueframe.destinations import Destination, queue
from queueframe.functions.row_text import to_message_bodies
from queueframe.options import (
    SINK_CLIENT_ID,
    Options,
    get_required_option,
    sink_destination,
    text,
)
from queueframe.sinks.publish import check_save_mode
from queueframe.sinks.stream_sink import force_state_commit
from queueframe.streaming.job import StreamJob


def send_rows(df: DataFrame, broker: Broker, destination: Destination) -> int:
    """Send each row as a text message, in order within each partition, using one connection per non-empty partition."""
    uri = destination.uri

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch, num_sent = next(batches, None), 0
        if first_batch is not None:
            with broker.connect(TaskContext.get().partitionId()) as client:
                for batch in chain([first_batch], batches):
                    for body in batch["content"].to_pylist():
                        client.send(uri, body)
                    num_sent += batch.num_rows
        yield pa.record_batch({"sent": pa.array([num_sent], pa.int64())})

    return (
        to_message_bodies(df)
        .mapInArrow(send_partition, "sent bigint")
        .agg(F.sum("sent"))
        .first()[0]
        or 0
    )


def publish_to_broker(
    df: DataFrame,
    options: Options,
    providers: Mapping[str, Provider],
    mode: str = "errorifexists",
    connections: int | None = None,
) -> DataFrame:
    """Like `publish`, but sends to the `queue` option on a live broker. `connections` defaults to one per partition."""
    destination = queue(get_required_option(options, "queue"))
    broker = Broker.from_options(options, providers)
    check_save_mode(mode)
    send_rows(df.repartition(connections) if connections else df, broker, destination)
    return df


def publish_batch_to_broker(
    df: DataFrame,
    options: Options,
    providers: Mapping[str, Provider],
    folder: str,
    batch_id: int,
    parts: int | None = None,
) -> bool:
    """Like `publish_batch`, but sends to the `topic` option (or `queue` if unset) on a live broker.

    Return True if the batch was sent. `folder` identifies the writer. Each attempt is logged with a preview, and an
    interrupted batch resumes without resending its finished `parts`; see `BatchSender`.
    """
    broker = Broker.from_options(options, providers, SINK_CLIENT_ID)
    if not (text(options, "topic") or text(options, "queue")):
        raise ValueError("One of the options 'topic' and 'queue' is required")
    return BatchSender(
        df.sparkSession, broker, sink_destination(options), folder, parts
    ).send(df, batch_id)


class BrokerPublisher(StreamJob):
    """Like `StreamPublisher`, but sends each micro-batch to a live broker through a `BatchSender`."""

    def __init__(
        self,
        df: DataFrame,
        options: Options,
        providers: Mapping[str, Provider],
        folder: str | None = None,
        output_mode: str = "append",
        preview: bool = True,
        parts: int | None = None,
    ) -> None:
        super().__init__(df, folder, output_mode)
        self.broker = Broker.from_options(options, providers, SINK_CLIENT_ID)
        self.destination = sink_destination(options)
        self._preview, self._parts = preview, parts

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        folder = f"{self.folder}/sent/{self.writer}"
        sender = BatchSender(
            self.spark,
            self.broker,
            self.destination,
            folder,
            self._parts,
            self._preview,
        )
        if not sender.is_new(batch_id):
            force_state_commit(batch_df)
        sender.send(batch_df, batch_id)
