"""Progress tracking for a writer of numbered batches."""

from __future__ import annotations

from pyspark.sql import SparkSession

from queueframe.storage.files import HadoopFileSystem

# Markers are bucketed into subfolders so the latest can be found without listing them all.
_MARKERS_PER_FOLDER = 1000


class BatchMarkers:
    """Marker folders that record which batches have started and completed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._files = HadoopFileSystem(spark, folder)

    def start(self, batch_id: int) -> None:
        self._files.mark(self._mark("started", batch_id))

    def complete(self, batch_id: int) -> None:
        self._files.mark(self._mark("completed", batch_id))

    def has_started(self, batch_id: int) -> bool:
        return self._files.exists(self._mark("started", batch_id))

    def last_completed(self) -> int:
        """Return the highest completed batch ID, or -1 if there is none."""
        for bucket in sorted(self._numbers("completed/*"), reverse=True):
            if completed_ids := self._numbers(f"completed/{bucket}/*"):
                return max(completed_ids)
        return -1

    def broken_off(self) -> list[int]:
        """Return the IDs of started but incomplete batches after the last completed one."""
        last_completed_id = self.last_completed()
        return [
            batch_id
            for batch_id in self._numbers("started/*/*")
            if batch_id > last_completed_id
        ]

    def _numbers(self, pattern: str) -> list[int]:
        return list(map(int, self._files.names(f"{self._folder}/{pattern}")))

    def _mark(self, state: str, batch_id: int) -> str:
        return f"{self._folder}/{state}/{batch_id // _MARKERS_PER_FOLDER}/{batch_id}"
