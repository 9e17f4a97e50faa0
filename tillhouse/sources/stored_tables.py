"""Parquet tables with atomic commits for restartable jobs.

Each write goes to a new numbered subdirectory and is committed only once Spark adds its ``_SUCCESS`` marker,
so readers never see a partial write and nothing is overwritten. A table supports one writer at a time.
A writer can delete its own superseded commits; ``superseded`` lists the rest for cleanup.
"""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.changes import conform_to_schema, delete_rows, update_rows
from tillhouse.sources.folders import (
    Folder,
    ManagedFolder,
    escape_glob_path,
    create_success_marker_writer,
)
from tillhouse.sources.literals import as_schema, literal_table


class _Commit(NamedTuple):
    number: str
    kind: str
    label: str
    attempt: str

    @property
    def name(self) -> str:
        return ".".join(self)


class _CommitFolders(ABC):
    """Base class for listing, reading and writing the commit directories under a table's path."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.schema = as_schema(schema)
        self._folder = Folder(spark, path)
        self._own: list[ManagedFolder] = []

    def drop_own_superseded(self) -> None:
        """Delete superseded commits written by this instance. DataFrames that still reference them will fail."""
        required_names = self._needed() if self._own else set()
        for commit_dir in [
            commit_dir
            for commit_dir in self._own
            if commit_dir.name not in required_names
        ]:
            commit_dir.remove()
            self._own.remove(commit_dir)

    def superseded(self) -> list[str]:
        """Return the paths of the commits that the table no longer needs."""
        required_names = self._needed()
        return [
            f"{self._folder.path}/{commit.name}"
            for commit in self._writes()
            if commit.name not in required_names
        ]

    @abstractmethod
    def _needed(self) -> set[str]:
        """Return the names of the commits that the table still depends on."""

    def _writes(self) -> list[_Commit]:
        markers = self._folder.glob("*.*.*.*/_SUCCESS")
        return [_Commit(*marker.split("/")[0].split(".")) for marker in markers]

    def _write(
        self, df: DataFrame, kind: str, label: str = "", *partition_cols: str
    ) -> str:
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"a label may hold only letters, digits, _ and -, unlike {label!r}"
            )
        commit_number = (
            max((int(commit.number) for commit in self._writes()), default=0) + 1
        )
        commit_dir = ManagedFolder(
            self.spark,
            self._folder.path,
            _Commit(f"{commit_number:09d}", kind, label, "try").name,
        )
        create_success_marker_writer(df).parquet(
            commit_dir.path, "append", partitionBy=list(partition_cols) or None
        )
        self._own.append(commit_dir)
        return commit_dir.name

    def _read(self, names: Collection[str]) -> DataFrame:
        if not names:
            return literal_table(self.spark, [], self.schema)
        paths = [escape_glob_path(f"{self._folder.path}/{name}") for name in names]
        return self.spark.read.schema(self.schema).parquet(*paths)


class StoredTable(_CommitFolders):
    """A table that supports appends and full overwrites."""

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the result."""
        return self._read([commit.name for commit in self._current()])

    def labels(self) -> set[str]:
        """Return the labels of all commits, including superseded ones."""
        return {commit.label for commit in self._writes() if commit.label}

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append rows, filling missing columns with null, and read them back.

        A labeled append replaces the current rows with the same label, so retrying a batch
        after an interruption is idempotent.
        """
        return self._read(
            [self._write(conform_to_schema(df, self.schema), "append", label)]
        )

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table and read it back. ``df`` may be derived from the table itself."""
        return self._read(
            [self._write(conform_to_schema(df, self.schema), "replace", label)]
        )

    def update(
        self, values: Mapping[str, Any], where: Column | None = None
    ) -> DataFrame:
        """Update columns in the rows matching ``where``, or in all rows if it is omitted."""
        return self.replace(update_rows(self.read(), values, where))

    def delete(self, where: Column | None = None) -> DataFrame:
        """Delete the rows matching ``where``, or all rows if it is omitted."""
        return self.replace(delete_rows(self.read(), where))

    def _needed(self) -> set[str]:
        # Retain labeled commits, since the label is the only record that a batch was applied.
        return {commit.name for commit in self._current()} | {
            c.name for c in self._writes() if c.label
        }

    def _current(self) -> list[_Commit]:
        active_commits: dict[str, _Commit] = {}
        for commit in self._writes():
            if commit.kind == "replace":
                active_commits = {commit.name: commit}
            else:
                active_commits[commit.label or commit.name] = commit
        return list(active_commits.values())


class RangePartitionedTable(_CommitFolders):
    """A table for upserts, partitioned so that a merge rewrites only the affected partitions.

    ``position`` is an integer derived from a row's key, such as an ID or a day number. Each range of
    ``span`` positions maps to one partition, so changes to recent keys do not rewrite old partitions.
    Ranges are assigned modulo ``slices``, so the partition count is bounded regardless of the keys.
    These three parameters must not change for the lifetime of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        position: Column,
        span: int,
        slices: int = 1024,
    ) -> None:
        super().__init__(spark, path, schema)
        range_index = F.call_function(
            "div", F.coalesce(position, F.lit(0)), F.lit(span)
        )
        self._slice = F.pmod(range_index, F.lit(slices))

    def read(self) -> DataFrame:
        """Read the latest committed version of each partition."""
        return self._read(self._current().values())

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions containing the changed keys with ``merge_fn(existing_df, changes_df)``.

        ``merge_fn`` performs the upsert and must not leave a partition empty.
        """
        # The partition count is fixed, so this collect stays small regardless of the size of the changes.
        affected_partitions = {
            f"slice={row[0]}"
            for row in changes_df.select(self._slice).distinct().collect()
        }
        if affected_partitions:
            existing_df = self._read(
                [
                    name
                    for partition, name in self._current().items()
                    if partition in affected_partitions
                ]
            )
            merged_df = conform_to_schema(
                merge_fn(existing_df, changes_df), self.schema
            ).withColumn("slice", self._slice)
            self._write(merged_df.hint("rebalance", "slice"), "merge", "", "slice")

    def _needed(self) -> set[str]:
        return {name.split("/")[0] for name in self._current().values()}

    def _current(self) -> dict[str, str]:
        committed_names = {commit.name for commit in self._writes()}
        partition_dirs = (name.split("/") for name in self._folder.glob("*/slice=*"))
        return {
            partition: f"{commit}/{partition}"
            for commit, partition in partition_dirs
            if commit in committed_names
        }


class StateLog:
    """A small append-only log of JSON records that persists job state between runs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def records(self) -> list[dict]:
        """Return all records, oldest first."""
        return [
            json.loads(self._folder.read_note(name))
            for name in self._folder.glob("*.json")
        ]

    def latest(self) -> dict | None:
        """Return the latest record, or ``None`` if the log is empty."""
        names = self._folder.glob("*.json")
        return json.loads(self._folder.read_note(names[-1])) if names else None

    def add(self, record: dict) -> None:
        """Append a record atomically."""
        sequence_number = len(self._folder.glob("*.json")) + 1
        self._folder.write_note(f"{sequence_number:09d}.json", json.dumps(record))
