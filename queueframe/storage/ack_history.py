"""An exported acknowledgement table, indexed so that a micro-batch reads only its own acknowledgements."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queueframe.destinations import Destination
from queueframe.functions.times import utc_day
from queueframe.messages import ACK_SCHEMA, deduplicate_messages
from queueframe.plans.extent import TimeCoverage
from queueframe.storage.files import HadoopFileSystem
from queueframe.storage.workspace import empty_frame, run_in_parallel, save_once

# Partition for acks with no stored message. The message may still arrive later.
_UNMATCHED = "unmatched"
_ARRIVAL_SCHEMA = "message_id string, queue string, enqueued_at timestamp"


class _SourceFiles(NamedTuple):
    """Ack export files and stored message files."""

    acks: list[str]
    messages: list[str]


class _IndexStep(NamedTuple):
    """The files ingested by one index step, and the backlog of unmatched acks after it.

    `waiting` counts the unmatched rows written from step `waiting_since` onward; `resolved` of them have since matched.
    """

    acks: list[str]
    messages: list[str]
    waiting_since: int = 0
    waiting: int = 0
    resolved: int = 0


class AckHistory:
    """An ack export, with an index under `index_root` that adds the message arrival times the export lacks.

    The index is built incrementally: each step ingests the files added since the previous one and stores each ack
    once, partitioned by its message's arrival day. Acks with no stored message go to a separate partition that
    batches never read, and are checked once against each new message file. The index also maps ID blocks to files,
    so that new acks can be matched to older messages.
    """

    def __init__(self, spark: SparkSession, path: str, index_root: str) -> None:
        self._spark = spark
        self._path = path
        self._index_root = index_root
        self._files = HadoopFileSystem(spark, index_root)
        self._known_steps: list[_IndexStep] = []

    def read(self) -> DataFrame:
        """Read the full export."""
        return self._read(ACK_SCHEMA, [self._path])

    def covers(self, messages: DataFrame) -> bool:
        """Return whether all export files and all input files of `messages` have been indexed."""
        return not any(
            self._missing(
                _SourceFiles(self._export_files(), _list_input_files(messages)),
                self._steps(),
            )
        )

    def update(self, messages: DataFrame) -> None:
        """Index new files from the export and from `messages`, a scan of all stored messages."""
        source_files = _SourceFiles(self._export_files(), _list_input_files(messages))
        # A concurrent job may commit the next step first, with a different set of files.
        while any(new_files := self._missing(source_files, steps := self._steps())):
            save_once(
                self._spark,
                f"{self._index_root}/step={len(steps)}",
                partial(self._write_step, new_files, steps),
            )

    def near(self, batch: TimeCoverage, destination: Destination) -> DataFrame:
        """Return a superset of the acks for a batch's messages, provided the index `covers` them."""
        day_paths = self._files.glob(
            f"{self._index_root}/step=*/acks/day={{{','.join(batch.days())}}}"
        )
        acks = self._read(f"{ACK_SCHEMA}, queue string, arrival_us bigint", day_paths)
        return (
            acks.filter(destination.matches())
            .filter(batch.covers("arrival_us"))
            .drop("queue", "arrival_us")
        )

    def _write_step(
        self, new_files: _SourceFiles, prior_steps: list[_IndexStep], folder: str
    ) -> None:
        acks = self._read(
            ACK_SCHEMA,
            [self._path] if self._is_one_file() and new_files.acks else new_files.acks,
        )
        candidate_files = (
            self._files_with_ids(acks) if prior_steps and new_files.acks else set()
        )
        step = (
            prior_steps[-1]._replace(**new_files._asdict())
            if prior_steps
            else _IndexStep(*new_files)
        )
        steps = (
            ",".join(map(str, range(step.waiting_since, len(prior_steps))))
            if new_files.messages
            else ""
        )
        backlog = self._read(
            ACK_SCHEMA,
            self._files.glob(
                f"{self._index_root}/step={{{steps}}}/acks/day={_UNMATCHED}"
            ),
        )
        acks = (
            acks.withColumn("waited", F.lit(False))
            .distinct()
            .union(backlog.withColumn("waited", F.lit(True)))
        )

        new_messages = self._read(_ARRIVAL_SCHEMA, new_files.messages)
        arrivals = deduplicate_messages(
            new_messages.union(self._read(_ARRIVAL_SCHEMA, candidate_files))
        )
        joined = acks.join(arrivals, "message_id", "left")
        # Rewrite the backlog only when that halves it, keeping the total rewritten below the size of the export.
        if new_files.messages and 2 * step.resolved >= step.waiting:
            step = _IndexStep(*new_files, waiting_since=len(prior_steps))
        else:
            joined = joined.filter("enqueued_at IS NOT NULL OR NOT waited")
        writes = [partial(_write_by_day, joined, f"{folder}/acks")]
        if new_files.messages:
            blocks = new_messages.select(_id_block(), "_metadata.file_path").distinct()
            writes.append(partial(blocks.write.parquet, f"{folder}/blocks"))
        run_in_parallel(self._spark, *writes)

        written = self._spark.read.schema("waited boolean, day string").parquet(
            f"{folder}/acks"
        )
        is_waiting = F.col("day") == _UNMATCHED
        n_waiting, n_resolved = written.agg(
            F.count_if(is_waiting), F.count_if(F.col("waited") & ~is_waiting)
        ).first()
        step = step._replace(
            waiting=step.waiting + n_waiting, resolved=step.resolved + n_resolved
        )
        self._files.write_text(f"{folder}/step.json", json.dumps(step._asdict()))

    def _files_with_ids(self, acks: DataFrame) -> set[str]:
        """Return previously indexed message files that still exist and may contain an acknowledged ID."""
        blocks = self._read(
            "block bigint, file_path string",
            self._files.glob(f"{self._index_root}/step=*/blocks"),
        )
        matches = (
            blocks.join(acks.select(_id_block()).distinct(), "block", "left_semi")
            .select("file_path")
            .distinct()
        )
        paths = _normalize_paths(row.file_path for row in matches.collect())
        return {
            path for path in paths if HadoopFileSystem(self._spark, path).exists(path)
        }

    def _steps(self) -> list[_IndexStep]:
        steps = list(self._known_steps)
        while self._files.exists(folder := f"{self._index_root}/step={len(steps)}"):
            steps.append(
                _IndexStep(**json.loads(self._files.read_text(f"{folder}/step.json")))
            )
        self._known_steps = steps
        return steps

    @staticmethod
    def _missing(sources: _SourceFiles, steps: list[_IndexStep]) -> _SourceFiles:
        acks = set(sources.acks).difference(*(step.acks for step in steps))
        return _SourceFiles(
            sorted(acks),
            sorted(
                set(sources.messages).difference(*(step.messages for step in steps))
            ),
        )

    def _export_files(self) -> list[str]:
        """List the export files. A single-file export is overwritten as it grows, so each size counts as a new file."""
        if self._is_one_file():
            return [
                f"{self._path} of {HadoopFileSystem(self._spark, self._path).usage(self._path)[1]} bytes"
            ]
        return _list_input_files(
            self._spark.read.schema(ACK_SCHEMA).parquet(self._path)
        )

    def _is_one_file(self) -> bool:
        return HadoopFileSystem(self._spark, self._path).is_file(self._path)

    def _read(self, schema: str, paths: Collection[str]) -> DataFrame:
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(self._spark, schema)
        )


def _write_by_day(acks: DataFrame, folder: str) -> None:
    """Write acks partitioned by the day of their message's `enqueued_at` and sorted by arrival time."""
    day = F.coalesce(utc_day("enqueued_at").cast("string"), F.lit(_UNMATCHED))
    output = acks.withColumns(
        {"arrival_us": F.unix_micros("enqueued_at"), "day": day}
    ).drop("enqueued_at")
    output.hint("rebalance", "day").sortWithinPartitions(
        "day", "arrival_us"
    ).write.partitionBy("day").parquet(folder)


def _id_block() -> Column:
    """Hash the ID prefix. Provider IDs end in a counter, so 1,000 consecutive IDs share a block and span few files."""
    return F.expr("xxhash64(left(message_id, length(message_id) - 3)) AS block")


def _list_input_files(df: DataFrame) -> list[str]:
    return _normalize_paths(df.inputFiles())


def _normalize_paths(uris: Iterable[str]) -> list[str]:
    """Normalize the file URIs Spark reports to a canonical form that it also accepts as input."""
    return [
        f"{uri.scheme}://{uri.netloc}{unquote(uri.path)}" for uri in map(urlsplit, uris)
    ]
