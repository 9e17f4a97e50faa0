"""Copy files from an internal stage into a table that tracks its load history."""

from __future__ import annotations

from collections.abc import Callable, Collection
from posixpath import dirname, relpath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.runtime import new_scratch_folder, tidy_scratch, utc_now
from tillhouse.sources.dataset import LINES_SCHEMA
from tillhouse.sources.file_sets import FileSet, list_files
from tillhouse.sources.folders import ManagedFolder
from tillhouse.sources.stored_tables import StateLog, StoredTable
from tillhouse.sources.text_files import read_lines, write_lines

_HISTORY_SCHEMA = "file_name string, loaded_at timestamp_ntz"


class Stage:
    """A new staging folder that holds only copies, so purging never affects the source files."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = ManagedFolder(spark, new_scratch_folder(spark, "stage"), "files")

    def put(self, lines: DataFrame) -> None:
        """Stage files from rows of ``file_name``, ``line_no`` and ``line``; see ``read_lines``."""
        write_lines(lines, self._folder.path)

    def files(self) -> FileSet:
        """List the currently staged files."""
        return list_files(self._spark, self._folder.path)

    def purge(self, files: FileSet) -> None:
        """Delete the staged copies of the given subset of :meth:`files`."""
        for part in files.pieces:
            self._folder.remove(relpath(dirname(part.path), self._folder.path))


class CopyResult(NamedTuple):
    """The number of files and rows loaded by a copy."""

    files_loaded: int
    rows_loaded: int


def text_records(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines, skipping each file's header."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


class CopyTarget:
    """A table with its load history. ``parse_fn`` converts file lines into rows matching ``schema``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = LINES_SCHEMA,
        parse_fn: Callable[[DataFrame], DataFrame] = text_records,
    ) -> None:
        self._spark = spark
        self._to_rows = parse_fn
        self._path = path
        self._schema = schema
        self._truncations = StateLog(spark, f"{path}/truncations")
        self._open_generation()

    @tidy_scratch()
    def copy_from(
        self,
        stage: Stage,
        names: Collection[str] | None = None,
        force: bool = False,
        purge: bool = False,
    ) -> CopyResult:
        """Load the named files (default: all), skipping those already loaded unless ``force`` is set.

        With ``purge``, files are deleted from the stage after their rows and load history are written.
        """
        files = stage.files()
        if names is not None:
            files = files.where(F.col("file_name").isin(list(names)))
            if missing := set(names).difference(files.names):
                raise FileNotFoundError(f"not staged: {', '.join(sorted(missing))}")
        if not force:
            files = files.without(self.history.read())
        if not files:
            return CopyResult(0, 0)

        label = f"copy-{len(self.history.labels()) + 1}"
        batch = self.rows.append(self._to_rows(read_lines(self._spark, files)), label)
        history_entries = files.as_table().withColumn(
            "loaded_at", timestamp_ntz_literal(utc_now())
        )
        self.history.append(history_entries, label)
        if purge:
            stage.purge(files)
        return CopyResult(len(files), batch.count())

    def truncate(self) -> None:
        """Atomically clear the table and its load history by starting a new generation of both."""
        self._truncations.add(
            {"generation": f"-{len(self._truncations.records()) + 1}"}
        )
        self._open_generation()

    def _open_generation(self) -> None:
        generation = (self._truncations.latest() or {}).get("generation", "")
        self.rows = StoredTable(
            self._spark, f"{self._path}/rows{generation}", self._schema
        )
        self.history = StoredTable(
            self._spark, f"{self._path}/history{generation}", _HISTORY_SCHEMA
        )
