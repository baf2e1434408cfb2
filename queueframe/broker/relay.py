"""Relay messages between two live brokers, with recovery from outages on either side."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from queueframe.broker.batches import BatchSender
from queueframe.broker.client import Broker, Provider
from queueframe.broker.ingest import IngestLimits
from queueframe.broker.receiver import LiveReceiver
from queueframe.destinations import topic
from queueframe.options import SINK_CLIENT_ID, Options, get_required_option


class LiveRelay(LiveReceiver):
    """Receives from a queue or subscription and republishes each envelope to a topic as row text.

    Source messages are consumed unless the `acknowledge` option is false. Redeliveries from the source are
    deduplicated. If a target outage interrupts a batch, only its unfinished parts are resent.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Options,
        target: Options,
        providers: Mapping[str, Provider],
        folder: str,
        receivers: int | None = None,
        limits: IngestLimits = IngestLimits(),
    ) -> None:
        broker = Broker.from_options(target, providers, SINK_CLIENT_ID)
        sender = BatchSender(
            spark, broker, topic(get_required_option(target, "topic")), f"{folder}/sent"
        )
        super().__init__(
            spark,
            {"acknowledge": True, **source},
            providers,
            sender.send,
            folder,
            receivers,
            limits,
        )
