"""Read and write queues and topics as Spark tables, in parallel, in batch or streaming mode."""

from queueframe.broker.ingest import ingest, read_live_queue
from queueframe.broker.publish import (
    BrokerPublisher,
    publish_batch_to_broker,
    publish_to_broker,
)
from queueframe.broker.receiver import LiveReceiver, LiveTableReceiver
from queueframe.broker.relay import LiveRelay
from queueframe.broker.stream import LiveStream, read_live_stream
from queueframe.destinations import ALL_QUEUES, ALL_TOPICS, Destination, queue, topic
from queueframe.functions.row_text import row_text
from queueframe.operators.envelopes import to_envelope
from queueframe.sinks.publish import publish, publish_batch
from queueframe.sinks.snapshots import SnapshotPublisher
from queueframe.sinks.stream_sink import RoutingPublisher, StreamPublisher
from queueframe.sources.consume import QueueConsumer, Share
from queueframe.sources.drain import drain
from queueframe.sources.groups import ConsumerGroup
from queueframe.sources.scan import read_queue
from queueframe.sources.stream import read_stream
from queueframe.storage.quarantine import Quarantine
from queueframe.storage.store import MessageStore
from queueframe.streaming.monitor import BatchMonitor
from queueframe.streaming.receiver import Receiver, TableReceiver
from queueframe.streaming.relay import TopicRelay

__all__ = [
    "ALL_QUEUES",
    "ALL_TOPICS",
    "BatchMonitor",
    "BrokerPublisher",
    "ConsumerGroup",
    "Destination",
    "LiveReceiver",
    "LiveRelay",
    "LiveStream",
    "LiveTableReceiver",
    "MessageStore",
    "Quarantine",
    "QueueConsumer",
    "Receiver",
    "RoutingPublisher",
    "Share",
    "SnapshotPublisher",
    "StreamPublisher",
    "TableReceiver",
    "TopicRelay",
    "drain",
    "ingest",
    "publish",
    "publish_batch",
    "publish_batch_to_broker",
    "publish_to_broker",
    "queue",
    "read_live_queue",
    "read_live_stream",
    "read_queue",
    "read_stream",
    "row_text",
    "to_envelope",
    "topic",
]
