"""Background receivers that stay connected while their messages are processed."""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from concurrent.futures import Future, wait
from threading import Lock
from typing import Self

from pyspark.sql import SparkSession

from queueframe.broker.ingest import Receivers, StopSignal
from queueframe.storage.files import HadoopFileSystem
from queueframe.storage.workspace import run_in_background

log = logging.getLogger(__name__)

# Number of cores reserved by listeners, keyed by application id.
_reserved_cores: Counter[str] = Counter()
_reserved_cores_lock = Lock()


def require_spare_core(spark: SparkSession, receivers: int) -> None:
    """Raise `ValueError` if new and existing receivers would occupy every core and starve message processing."""
    sc = spark.sparkContext
    if _reserved_cores[sc.applicationId] + receivers >= sc.defaultParallelism:
        raise ValueError(
            "Receivers that stay connected hold a core each, and would leave the handler no core"
        )


class Listener:
    """Runs receivers as a background Spark job from the first `poll` until the `with` block exits.

    With `until_idle`, each receiver instead stops at its first idle timeout. Stop markers are written to `folder`.
    """

    def __init__(
        self,
        spark: SparkSession,
        receivers: Receivers,
        folder: str,
        until_idle: bool = False,
    ) -> None:
        self._spark = spark
        self._receivers = receivers
        self._until_idle = until_idle
        self._application = spark.sparkContext.applicationId
        self._files = HadoopFileSystem(spark, folder)
        self._folder = self._files.qualified(folder)
        self._job: Future | None = None
        self._stop: StopSignal | None = None

    def __enter__(self) -> Self:
        with _reserved_cores_lock:
            require_spare_core(self._spark, self._receivers.count)
            _reserved_cores[self._application] += self._receivers.count
        return self

    def __exit__(self, *_exc_info: object) -> None:
        try:
            if self._job:
                self._files.mark(self._stop.path)
                if error := self._job.exception():
                    log.warning(
                        "A receiver failed while it was being stopped: %s", error
                    )
        finally:
            with _reserved_cores_lock:
                _reserved_cores[self._application] -= self._receivers.count

    def poll(self, timeout_seconds: float) -> bool:
        """Wait up to `timeout_seconds` for the receivers and return whether they are still active.

        If they have failed, the error is raised and the next poll restarts them. The next poll also restarts them
        after an unexpected stop, which happens when a failed receiver's executor is lost before reporting the error.
        """
        if not self._job:
            stop = self._stop = StopSignal(
                f"{self._folder}/{uuid.uuid4().hex}", at_silence=self._until_idle
            )
            self._job = run_in_background(
                lambda: self._receivers.run(self._spark, stop)
            )
        if not wait([self._job], timeout_seconds).done:
            return True
        if error := self._job.exception():
            self._job = None
            self._files.mark(self._stop.path)
            raise error
        if self._files.exists(self._stop.path):
            self._job = None
        return not self._job
