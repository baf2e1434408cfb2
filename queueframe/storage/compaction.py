"""Small-file compaction for append-only tables, safe to run alongside reads and writes."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from queueframe.plans.narrowing import prefilter_by_keys
from queueframe.plans.ranges import RangePartitioner
from queueframe.storage.append_table import AppendTable
from queueframe.storage.workspace import empty_frame, materialize

# Target size of the values in one file, before compression.
TARGET_FILE_BYTES = 512 << 20

_SLICES_PER_FILE = 32
_MAX_DUPLICATES_PER_TASK = 16

_MERGED_PREFIX = "merged_"
_REPLACED_FILES_MANIFEST = "_replaces"


class CompactionResult(NamedTuple):
    """The number of files replaced and written by a compaction."""

    files_replaced: int = 0
    files_written: int = 0


@dataclass
class _PartitionFolder:
    """A partition's live and replaced files, as `part=<name>/<file>`, and its compaction count."""

    live: list[str] = field(default_factory=list)
    replaced: list[str] = field(default_factory=list)
    merges: int = 0


class CompactingTable(AppendTable):
    """A partitioned `AppendTable` that supports compaction.

    Compaction adds one part to a partition, with a manifest of the files it replaces. A single rename therefore
    publishes the new files and hides the old ones, and a failure between partitions leaves each one consistent.
    Existing files are never modified or moved, so in-flight reads are unaffected.
    """

    def read_with_part(
        self,
        parts: Iterable[str | int] | None = None,
        partitions: Iterable[str] | None = None,
        wanted: Callable[[str], bool] | None = None,
        subpartitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Like `AppendTable.read_with_part`, but skip replaced files unless their parts are requested by name."""
        if parts is not None or not self._files.exists(f"{self.path}/_merged"):
            return super().read_with_part(parts, partitions, wanted, subpartitions)
        folders = self._list(partitions, subpartitions)
        live_files = (
            f"{name}/{file}" for name, folder in folders.items() for file in folder.live
        )
        return self._read_files(
            [
                file
                for file in live_files
                if not wanted or wanted(_parse_part_name(file))
            ]
        )

    def superseded(self) -> list[str]:
        """List replaced files that still exist, or their part's folder if it is committed and has no live files."""
        committed_parts, paths = set(self.parts()), set()
        for name, folder in self._list().items():
            live_parts = set(map(_parse_part_name, folder.live))
            for file in folder.replaced:
                part = _parse_part_name(file)
                is_obsolete = part not in live_parts and (
                    part in committed_parts or is_merged(part)
                )
                paths.add(
                    f"{self.path}/{name}/part={part}"
                    if is_obsolete
                    else f"{self.path}/{name}/{file}"
                )
        return sorted(paths)

    def compact(
        self,
        key_cols: Sequence[str],
        order: str,
        file_bytes: int = TARGET_FILE_BYTES,
        is_final: Callable[[str], bool] | None = None,
        from_part: Mapping[str, Column] | None = None,
    ) -> CompactionResult:
        """Compact files added since the last run into files of `file_bytes` plus at most one row, sorted by `order`.

        Rows are deduplicated on `key_cols` within each partition. Of the previous compaction's output, only the last,
        partially filled file is rewritten. Parts that fail `is_final` are left untouched. `from_part` derives
        columns from the `part` column before the original part name is dropped.
        """
        folders = self._list()
        sources = {}
        retained_files = []
        for name, folder in folders.items():
            merged = [file for file in folder.live if is_merged(_parse_part_name(file))]
            new_files = set(folder.live).difference(merged)
            if new_files := [
                file
                for file in new_files
                if not is_final or is_final(_parse_part_name(file))
            ]:
                tail_files = sorted(
                    file
                    for file in merged
                    if _parse_part_name(file) == f"{_MERGED_PREFIX}{folder.merges}"
                )[-1:]
                sources[name] = new_files + tail_files
                retained_files += [
                    f"{name}/{file}" for file in merged if file not in tail_files
                ]
        if not sources:
            return CompactionResult()

        self._files.mark(f"{self.path}/_merged")
        input_files = [
            f"{name}/{file}" for name, files in sources.items() for file in files
        ]
        df = self._read_files(input_files).withColumns(from_part or {}).drop("part")
        if retained_files:
            df = _exclude_existing_keys(
                df,
                self._read_files(retained_files),
                F.struct(*self.partition_by, *key_cols),
            )
        output = _assign_output_files(
            df, self.partition_by, key_cols, order, file_bytes
        )
        staging = f"{self.path}/_staging/{uuid.uuid4().hex}"
        try:
            output.write.partitionBy(*self.partition_by, "file").parquet(staging)
            n_written = sum(
                self._publish(staging, name, folders[name], files)
                for name, files in sources.items()
            )
        finally:
            self._files.discard(staging)
        return CompactionResult(len(input_files), n_written)

    def _publish(
        self, staging: str, name: str, folder: _PartitionFolder, sources: Sequence[str]
    ) -> int:
        """Replace one partition's `sources` with its staged files and return the number of files published."""
        part_path = f"{staging}/{name}/part"
        staged_files = self._files.glob(f"{staging}/{name}/file=*/*.parquet")
        for path in staged_files:
            file_number, _, file = path.rpartition("/file=")[2].partition("/")
            self._files.move(path, f"{part_path}/{int(file_number):09}-{file}")
        # Manifests are cumulative, so readers only need the latest one.
        self._files.write_text(
            f"{part_path}/{_REPLACED_FILES_MANIFEST}",
            "\n".join([*folder.replaced, *sources]),
        )
        self._files.move(
            part_path, f"{self.path}/{name}/part={_MERGED_PREFIX}{folder.merges + 1}"
        )
        return len(staged_files)

    def _list(
        self,
        partitions: Iterable[str] | None = None,
        subpartitions: Iterable[str] | None = None,
    ) -> dict[str, _PartitionFolder]:
        """Return the partition folders, keyed by path relative to the table root."""
        folders = defaultdict(_PartitionFolder)
        levels = self._levels(partitions, subpartitions)
        for path in self._files.glob(
            "/".join(
                [
                    self.path,
                    *levels,
                    "part=*",
                    f"{{[!._]*.parquet,{_REPLACED_FILES_MANIFEST}}}",
                ]
            )
        ):
            *name, part, file = path.split("/")[-len(levels) - 2 :]
            folder = folders["/".join(name)]
            if file == _REPLACED_FILES_MANIFEST:
                folder.merges = max(
                    folder.merges, int(part.removeprefix(f"part={_MERGED_PREFIX}"))
                )
            else:
                folder.live.append(f"{part}/{file}")
        for name, folder in folders.items():
            if folder.merges:
                manifest = self._files.read_text(
                    f"{self.path}/{name}/part={_MERGED_PREFIX}{folder.merges}/{_REPLACED_FILES_MANIFEST}"
                )
                existing = set(folder.live)
                replaced = set(manifest.split("\n"))
                folder.live, folder.replaced = sorted(existing - replaced), sorted(
                    existing & replaced
                )
        return folders

    def _read_files(self, files: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, part string"
        if not files:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{file}" for file in files))


def is_merged(part: str) -> bool:
    """Return whether the part was written by a compaction."""
    return part.startswith(_MERGED_PREFIX)


def _exclude_existing_keys(df: DataFrame, stored: DataFrame, key: Column) -> DataFrame:
    """Drop rows whose key is in `stored`. The few matching keys are materialized first to avoid shuffling payloads."""
    keys = df.select(key.alias("key"))
    matched = materialize(
        prefilter_by_keys(stored.select(key.alias("key")), "key", keys).join(
            keys, "key", "left_semi"
        )
    )
    return df.join(matched, key == matched["key"], "left_anti")


def _assign_output_files(
    df: DataFrame,
    partition_by: Sequence[str],
    key_cols: Sequence[str],
    order: str,
    file_bytes: int,
) -> DataFrame:
    """Deduplicate rows by key within each partition, assign output `file` numbers, and sort for writing.

    Full rows are shuffled only once, by output file, which colocates duplicates. To find file boundaries, each
    partition is split into sampled range slices whose sizes are summed; only slices containing a boundary are sorted.
    """
    sort_cols = [order, *(name for name in key_cols if name != order)]
    sized = df.withColumns(
        {
            "group": F.struct(*partition_by),
            "position": F.struct(*sort_cols),
            "size": _estimate_row_bytes(df.drop(*partition_by)),
        }
    )
    is_sampled = F.pmod(
        F.xxhash64(*sort_cols), F.lit(max(file_bytes // _SLICES_PER_FILE, 1))
    ) < F.col("size")
    slice_partitioner = RangePartitioner(sized.filter(is_sampled))
    totals = materialize(
        _compute_slice_sizes(slice_partitioner.number(sized, "slice"), key_cols, order)
    )
    sized = _deduplicate_selected_keys(
        sized,
        totals.filter("key IS NOT NULL").select("key"),
        F.struct("group", *key_cols),
    )
    file_partitioner = RangePartitioner(
        _compute_file_boundaries(
            slice_partitioner.number(sized, "slice"), totals, file_bytes
        )
    )

    assigned = (
        file_partitioner.number(sized, "file")
        .select(*df.columns, "file")
        .repartition(*partition_by, "file")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by, "file", *sort_cols).orderBy(order)
    )
    deduplicated = (
        assigned.withColumn("copy", row_number).filter("copy = 1").drop("copy")
    )
    return deduplicated.sortWithinPartitions(*partition_by, "file", order)


def _compute_slice_sizes(
    sliced: DataFrame, key_cols: Sequence[str], order: str
) -> DataFrame:
    """Compute each slice's deduplicated `size`, counting a row in the slice of its earliest occurrence.

    A row whose duplicates differ in `order`, or are too numerous for one task, is reported separately with its `key`.
    """
    order_differs = F.expr(
        f"min({order}) < max({order}) OR count({order}) NOT IN (0, count(*))"
    )
    key_stats = sliced.groupBy("group", *key_cols).agg(
        F.min("slice").alias("slice"),
        F.max("size").alias("size"),
        (order_differs | (F.count("*") > _MAX_DUPLICATES_PER_TASK)).alias("is_apart"),
    )
    key = F.when(F.col("is_apart"), F.struct("group", *key_cols)).alias("key")
    return key_stats.groupBy("group", "slice", key).agg(F.sum("size").alias("size"))


def _deduplicate_selected_keys(
    df: DataFrame, keys: DataFrame, key: Column
) -> DataFrame:
    """Keep only the earliest row for each `key` in `keys`, leaving all other rows unchanged."""
    if keys.isEmpty():
        return df
    keys = materialize(keys)
    duplicates = df.join(keys, key == keys["key"], "left_semi")
    earliest = (
        duplicates.groupBy(key)
        .agg(F.min_by(F.struct(*df.columns), "position").alias("row"))
        .select("row.*")
    )
    return df.join(keys, key == keys["key"], "left_anti").unionByName(
        materialize(earliest)
    )


def _compute_file_boundaries(
    sliced: DataFrame, totals: DataFrame, file_bytes: int
) -> DataFrame:
    """Return the `position` of each full file's last row. A row's byte offset in its partition determines its file."""
    sizes = totals.groupBy("group", "slice").agg(F.sum("size").alias("size"))
    cumulative = sizes.withColumn(
        "until", F.sum("size").over(Window.partitionBy("group").orderBy("slice"))
    )
    spans = cumulative.selectExpr(
        "group",
        "slice",
        "until - size AS offset",
        f"until DIV {file_bytes} AS next_file",
    )
    boundary_slices = F.broadcast(spans.filter(f"offset DIV {file_bytes} < next_file"))
    grouped = sliced.join(boundary_slices, ["group", "slice"]).groupBy(
        *spans.columns, "position"
    )
    running_size = F.sum("size").over(
        Window.partitionBy("group", "slice").orderBy("position")
    )
    offsets = grouped.agg(F.max("size").alias("size")).withColumn(
        "before", F.col("offset") + running_size - F.col("size")
    )
    candidates = offsets.withColumn("file", F.expr(f"before DIV {file_bytes}")).filter(
        "file < next_file"
    )
    return candidates.groupBy("group", "file").agg(F.max("position").alias("position"))


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size as the byte length of string and map columns plus eight bytes for every other column."""
    var_length_cols = [
        column.name
        for column in df.schema
        if isinstance(column.dataType, StringType | MapType)
    ]
    lengths = (
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in var_length_cols
    )
    return sum(
        lengths, F.lit(8 * (len(df.columns) - len(var_length_cols))).cast("bigint")
    )


def _parse_part_name(file: str) -> str:
    return file.split("/")[-2].removeprefix("part=")
