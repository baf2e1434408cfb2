"""Relay messages from a queue or subscription to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from queueframe.options import Options
from queueframe.sinks.publish import publish_batch
from queueframe.storage.store import MessageStore
from queueframe.streaming.preview import log_batch
from queueframe.streaming.receiver import Receiver


class TopicRelay(Receiver):
    """Logs each batch and republishes every full envelope to a topic, serialized as row text.

    Each message is relayed exactly once, even after a failure, because topic writes are tied to the
    checkpoint in `folder`. Unless `acknowledge` is set, source messages stay pending for other consumers.
    """

    def __init__(
        self, store: MessageStore, options: Options, topic: str, folder: str
    ) -> None:
        if not topic or not folder:
            raise ValueError(
                "A relay needs a target topic and a folder for its position"
            )
        super().__init__(store, options, self._relay, folder)
        self.topic = topic

    def _relay(self, envelopes: DataFrame, batch_id: int) -> None:
        log_batch(envelopes, batch_id)
        publish_batch(envelopes, self.store, self.topic, self.writer, batch_id)
