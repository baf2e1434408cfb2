"""A Parquet table with idempotent appends, so retried jobs write no duplicates."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queueframe.storage.files import HadoopFileSystem
from queueframe.storage.workspace import empty_frame

_PARALLEL_MOVES = 16


class AppendTable:
    """An append-only table of named parts, such as one per micro-batch, each committed at most once.

    Rows are stored in `<path>/[<column>=<value>/...]part=<name>/`, so any Parquet reader can use the
    table. A part is staged in a hidden folder and then renamed into place: concurrent writers
    never share a staging folder, and readers never see a partially written folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._files = HadoopFileSystem(spark, path)

    def append(
        self,
        df: DataFrame,
        part: str | int | None = None,
        partition: Sequence[str] = (),
        spread: bool = True,
    ) -> bool:
        """Append `df` under the given part name, or a generated one. Return False if the part is already committed.

        Rows are rebalanced by the partition columns, which splits large partitions across several
        tasks. If all rows belong to one partition, pass its values in `partition` to skip the shuffle.
        If they are already rebalanced, set `spread` to False.
        """
        part = uuid.uuid4().hex if part is None else part
        if self.contains(part):
            return False
        staging = f"{self.path}/_staging/{uuid.uuid4().hex}"
        columns = StructType.fromDDL(self.schema).fieldNames()
        try:
            if not self.partition_by:
                df.select(columns).write.parquet(staging)
                self._files.move(staging, self._marker(part))
                return True
            if not partition:
                output = (
                    df.select(columns).hint("rebalance", *self.partition_by)
                    if spread
                    else df.select(columns)
                )
                output.write.partitionBy(*self.partition_by).parquet(staging)
            else:
                folder = "/".join(
                    f"{key}={value}"
                    for key, value in zip(self.partition_by, partition, strict=True)
                )
                df.select(
                    [c for c in columns if c not in self.partition_by]
                ).write.parquet(f"{staging}/{folder}")
            self._move_partitions(staging, part)
            return True
        finally:
            self._files.discard(staging)

    def append_if_any(self, df: DataFrame, part: str | int | None = None) -> None:
        """Like `append` for an unpartitioned table, but create no part folder or file if `df` is empty."""
        part = uuid.uuid4().hex if part is None else part
        if self.contains(part):
            return
        staging = f"{self.path}/_staging/{uuid.uuid4().hex}"
        columns = StructType.fromDDL(self.schema).fieldNames()
        try:
            # Spark creates folders only for non-empty partitions, which avoids a separate count job.
            df.select(*columns, F.lit("new").alias("part")).write.partitionBy(
                "part"
            ).parquet(staging)
            if self._files.exists(f"{staging}/part=new"):
                self._files.move(f"{staging}/part=new", self._marker(part))
        finally:
            self._files.discard(staging)

    def contains(self, part: str | int) -> bool:
        """Return whether the part is fully committed."""
        return self._files.exists(self._marker(part))

    def parts(self, pattern: str = "*") -> list[str]:
        """List the names of committed parts, optionally filtered by a glob."""
        return [
            name.removeprefix("part=")
            for name in self._files.names(self._marker(pattern))
        ]

    def subpartitions(self, partitions: Iterable[str] | None = None) -> list[str]:
        """List the distinct values of the second partition column, optionally filtered by values of the first."""
        first_col, second_col = self.partition_by
        names = self._files.names(
            f"{self.path}/{first_col}={_glob_alternation(partitions)}/{second_col}=*"
        )
        return sorted({name.partition("=")[2] for name in names})

    def read(
        self,
        parts: Iterable[str | int] | None = None,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered by part name or by values of the first partition column.

        Both filters accept globs. Non-matching folders are pruned without being listed.
        """
        return self.read_with_part(parts, partitions).drop("part")

    def read_with_part(
        self,
        parts: Iterable[str | int] | None = None,
        partitions: Iterable[str] | None = None,
        wanted: Callable[[str], bool] | None = None,
        subpartitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Like `read`, but include each row's part name in a `part` column.

        `wanted` is a predicate on part names, and `subpartitions` filters on the second partition column.
        """
        schema = f"{self.schema}, part string"
        levels = [
            *self._levels(partitions, subpartitions),
            f"part={_glob_alternation(parts)}",
        ]
        all_parts = parts is None and wanted is None and subpartitions is None
        folders = self._files.glob(
            "/".join([self.path, *(levels[:1] if all_parts else levels)])
        )
        if wanted:
            folders = [
                folder for folder in folders if wanted(folder.rpartition("/part=")[2])
            ]
        if not folders:
            return empty_frame(self.spark, schema)
        is_full_scan = all_parts and partitions is None
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(self.path) if is_full_scan else reader.parquet(*folders)

    def _levels(
        self, partitions: Iterable[str] | None, subpartitions: Iterable[str] | None
    ) -> list[str]:
        """Build a glob for each partition level."""
        filters = dict(
            zip(self.partition_by, (partitions, subpartitions), strict=False)
        )
        return [
            f"{column}={_glob_alternation(filters.get(column))}"
            for column in self.partition_by
        ]

    def _marker(self, part: str | int) -> str:
        """Return the part's commit marker path: its data folder if unpartitioned, otherwise a marker written last."""
        return (
            f"{self.path}/_parts/part={part}"
            if self.partition_by
            else f"{self.path}/part={part}"
        )

    def _move_partitions(self, staging: str, part: str | int) -> None:
        depth = len(self.partition_by)

        def move_partition(folder: str) -> None:
            target = "/".join([self.path, *folder.split("/")[-depth:], f"part={part}"])
            if not self._files.exists(target):
                self._files.move(folder, target)

        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(move_partition, self._files.glob(staging + "/*=*" * depth)))
        self._files.mark(self._marker(part))


def _glob_alternation(patterns: Iterable[str | int] | None) -> str:
    return "*" if patterns is None else "{" + ",".join(map(str, patterns)) + "}"
