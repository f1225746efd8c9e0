"""Partitioned Parquet tables with atomic commits.

Plain Parquet has no multi-table transactions, and a stream may replay a micro-batch. Each change is
therefore written to a new directory and then committed by a small marker file that lists the active
directories and each stream's last committed batch. A job that fails before publishing its marker
leaves the tables unchanged.

    <root>/tables/<table>/write=<id>/<partition>=<n>/   immutable Parquet files
    <root>/commits/<n>.json                             commit markers; only the latest is read
    <root>/streams/<checkpoint>/                        Structured Streaming checkpoints

A store supports a single writer at a time and never deletes files.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Container, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeflow.filesystem import FileSystem, escape_glob
from changeflow.session import (
    WRITER_SETTINGS,
    rebind_to_session,
    create_isolated_session,
)
from changeflow.stores.layouts import Table


class PartitionFolder(NamedTuple):
    """The output directory of one write for one partition. `path` is relative to the store root."""

    path: str
    partition: int | None = None


class StreamProgress(NamedTuple):
    """A stream's checkpoint location and the id of its last committed micro-batch."""

    checkpoint: str
    batch: int


class TableChange(NamedTuple):
    """A pending change that appends `rows` to a table and drops the directories in `replaces`.

    `most_bytes` is an optional upper bound on the decoded size, so small writes can skip sizing.
    """

    table: Table
    rows: DataFrame | None = None
    replaces: Collection[PartitionFolder] = ()
    most_bytes: int | None = None


class Store:
    """A snapshot of the tables under `root`, loaded on creation and updated by its own commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)
        self._writer = create_isolated_session(spark, WRITER_SETTINGS)
        self._marker = {"number": 0, "tables": {}, "streams": {}}
        if markers := [
            path for path in self._children("commits") if path.endswith(".json")
        ]:
            self._marker = json.loads(
                self.files.read_text(f"{self.root}/{markers[-1]}")
            )

    @property
    def streams(self) -> dict[str, StreamProgress]:
        return {
            name: StreamProgress(*progress)
            for name, progress in self._marker["streams"].items()
        }

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._marker["tables"]

    def folders(
        self, table: Table, partitions: Container[int] | None = None
    ) -> set[PartitionFolder]:
        """Return a table's active directories, optionally limited to `partitions`."""
        folders = (
            PartitionFolder(*folder)
            for folder in self._marker["tables"].get(table.name, ())
        )
        return {f for f in folders if partitions is None or f.partition in partitions}

    def location(self, folder: PartitionFolder) -> str:
        """Return the full path of a partition directory."""
        return f"{self.root}/{folder.path}"

    def scan(
        self, table: Table, folders: Iterable[PartitionFolder] | None = None
    ) -> DataFrame:
        """Read the unmerged rows of a table, or of `folders`, including the partition column."""
        folders = self.folders(table) if folders is None else folders
        paths = sorted(escape_glob(self.location(folder)) for folder in folders)
        if not paths:
            return (
                self.spark.range(1)
                .limit(0)
                .select()
                .to(StructType.fromDDL(table.stored_schema))
            )
        reader = self.spark.read.option("basePath", f"{self.root}/tables/{table.name}")
        return (
            reader.schema(f"{table.stored_schema}, write string")
            .parquet(*paths)
            .drop("write")
        )

    def read(self, table: Table, partitions: Container[int] | None = None) -> DataFrame:
        """Read a table, optionally limited to `partitions`. A missing table reads as empty.

        Merge-on-read only shuffles the partitions that were written more than once.
        """
        folders = self.folders(table, partitions)
        write_counts = Counter(folder.partition for folder in folders)
        folders_to_merge = {
            folder
            for folder in folders
            if table.fold and write_counts[folder.partition] > 1
        }
        df = self.scan(table, folders - folders_to_merge).drop(table.partition_name)
        if not folders_to_merge:
            return df
        return df.unionByName(
            table.fold(self.scan(table, folders_to_merge).drop(table.partition_name))
        )

    def overwrite(
        self,
        table: Table,
        df: DataFrame | None,
        partitions: Container[int] | None = None,
    ) -> TableChange:
        """Build a change that overwrites a table, or only the given `partitions`, with `df`."""
        return TableChange(table, df, self.folders(table, partitions))

    def commit(
        self, *changes: TableChange, streams: dict[str, StreamProgress] | None = None
    ) -> None:
        """Atomically commit the table changes together with the updated stream progress."""
        with ThreadPoolExecutor(max(len(changes), 1)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._write), change)
                for change in changes
            ]
        folders_by_table = {
            change.table.name: self.folders(change.table) for change in changes
        }
        for change, future in zip(changes, futures):
            folders_by_table[change.table.name].difference_update(change.replaces)
            folders_by_table[change.table.name].update(future.result())
        marker = {
            "number": self._marker["number"] + 1,
            "tables": self._marker["tables"]
            | {name: sorted(folders) for name, folders in folders_by_table.items()},
            "streams": self.streams if streams is None else streams,
        }
        path = f"{self.root}/commits/{marker['number']:012d}.json"
        self.files.publish_text(path, json.dumps(marker))
        self._marker = marker

    def unused_folders(self) -> list[str]:
        """List unreferenced paths: replaced directories, orphaned checkpoints and old markers.

        While a writer is active, the result also includes its uncommitted directories.
        """
        active_paths = {
            path for folders in self._marker["tables"].values() for path, _ in folders
        }
        active_parents = {path.rpartition("/")[0] for path in active_paths}
        checkpoints = {progress.checkpoint for progress in self.streams.values()}
        markers = [path for path in self._children("commits") if path.endswith(".json")]
        unused_paths = [*markers[:-1], *set(self._children("streams")) - checkpoints]
        for write_dir in (
            path
            for table_dir in self._children("tables")
            for path in self._children(table_dir)
        ):
            if write_dir in active_parents:
                unused_paths += set(self._children(write_dir)) - active_paths
            elif write_dir not in active_paths:
                unused_paths.append(write_dir)
        return sorted(f"{self.root}/{path}" for path in unused_paths)

    def _children(self, path: str) -> list[str]:
        names = sorted(self.files.names(f"{self.root}/{path}"))
        return [f"{path}/{name}" for name in names if not name.startswith(("_", "."))]

    def _write(self, change: TableChange) -> list[PartitionFolder]:
        if change.rows is None:
            return []
        path = f"tables/{change.table.name}/write={uuid.uuid4().hex}"
        df = rebind_to_session(self._writer, change.rows)
        change.table.write(df, f"{self.root}/{path}", change.most_bytes)
        if change.table.partition is None:
            return [PartitionFolder(path)]
        return [
            PartitionFolder(subdir, int(subdir.rpartition("=")[2]))
            for subdir in self._children(path)
        ]
