"""List and read arbitrarily named files in a landing directory, and stage rows as such files.

A file's name is its path relative to the directory. Rows staged by this library go in a ``staged-<id>``
subdirectory, where every file, regardless of size, is stored as chunks named ``piece=<name>@<first line>``.
File names are escaped there, and no task has to write an entire file. Only these subdirectories are
read as chunks.

Spark's readers skip names that begin with ``_`` or ``.``. These hidden files are still listed, and
are read through a staged copy.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched
from urllib.parse import quote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Row,
    SparkSession,
)
from pyspark.sql import functions as F

from tillhouse.operators.sets import union_by_name
from tillhouse.runtime import new_temp_folder, limit_listing_parallelism, written
from tillhouse.sources.folders import (
    NO_CHECKSUM_FILES,
    Folder,
    ManagedFolder,
    escape_glob_path,
)
from tillhouse.sources.literals import literal_table

STAGED_FILES = "part-*"

_STAGED = "staged-[0-9a-f]{32}"
_DRAFTS = "_drafts-[0-9a-f]{32}"
_CHUNK_PATTERN = rf"(?s)\A{_STAGED}/piece=(.*)@([0-9]+)/"
_SCHEME_AND_HOST_PATTERN = "^[^:/]+:(?://[^/]*)?"
_LISTING_SCHEMA = "file_name string, first_line bigint, path string"
_HIDDEN_FILE_PATTERN = r"(?:\A|/)[_.]|\._COPYING_(?:/|$)"
_MAX_NAMES_IN_MEMORY = 100_000


@dataclass(frozen=True, eq=False)
class FileSet:
    """A set of files, backed by a DataFrame with each chunk's ``file_name``, ``first_line`` and ``path``.

    Filtering runs in Spark. Only the paths of the files that are actually read are collected to the
    driver, because Spark's readers take them as a list.
    """

    folder: str
    listing: DataFrame

    @cached_property
    def pieces(self) -> list[Row]:
        """The listing rows, collected to the driver."""
        return self.listing.collect()

    def __len__(self) -> int:
        return len(self.names)

    @property
    def names(self) -> list[str]:
        """The distinct file names in code-point order."""
        return sorted({chunk.file_name for chunk in self.pieces})

    def as_table(self) -> DataFrame:
        """Return the distinct file names as a DataFrame with a ``file_name`` column."""
        return self.listing.select("file_name").distinct()

    def where(self, condition: Column) -> FileSet:
        """Filter the files by a condition on ``file_name``."""
        return replace(self, listing=self.listing.where(condition))

    def without(self, processed_df: DataFrame) -> FileSet:
        """Exclude files by anti-joining on ``file_name`` with ``processed_df``, which can be any size."""
        return replace(
            self,
            listing=self.listing.join(
                processed_df.select("file_name"), "file_name", "left_anti"
            ),
        )

    def read(
        self, load_fn: Callable[[DataFrameReader, list[str], bool], DataFrame]
    ) -> DataFrame:
        """Union the results of ``load_fn(reader, paths, is_first_chunk)`` for first and subsequent chunks."""
        spark = self.listing.sparkSession
        path_groups = {True: [], False: []}
        staging_dir = None
        for name, first_line, path in self.pieces:
            if path == f"{self.folder}/{name}" and re.search(
                _HIDDEN_FILE_PATTERN, name
            ):
                staging_dir = staging_dir or Folder(
                    spark, new_temp_folder(spark, "copies")
                )
                path = _ensure_staged_copy(name, path, staging_dir)
            path_groups[first_line == 1].append(escape_glob_path(path))
        with limit_listing_parallelism(spark):
            reader = spark.read.options(**NO_CHECKSUM_FILES)
            return union_by_name(
                [
                    load_fn(reader, paths, is_first_chunk)
                    for is_first_chunk, paths in path_groups.items()
                    if paths
                ]
            )


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> FileSet:
    """Recursively list staged and unstaged files whose names end with ``suffix`` (case-sensitive)."""
    root = Folder(spark, folder)
    listing_dfs = [literal_table(spark, [], _LISTING_SCHEMA)]
    for entries in batched(_list_unstaged_files(root, suffix), _MAX_NAMES_IN_MEMORY):
        batch_df = literal_table(
            spark, ((name, 1, path) for name, path in entries), _LISTING_SCHEMA
        )
        listing_dfs.append(
            written(batch_df, "listing")
            if len(entries) == _MAX_NAMES_IN_MEMORY
            else batch_df
        )
    staged_paths = [
        escape_glob_path(f"{root.path}/{name}")
        for name in root.subfolders()
        if re.fullmatch(_STAGED, name)
    ]
    if staged_paths:
        with limit_listing_parallelism(spark):
            staged_df = spark.read.load(
                staged_paths,
                "binaryFile",
                recursiveFileLookup=True,
                pathGlobFilter=STAGED_FILES,
            )
        listing_dfs.append(
            staged_df.select(*_parse_chunk_path(F.col("path"), root.path), "path")
        )
    return FileSet(root.path, union_by_name(listing_dfs)).where(
        F.col("file_name").endswith(suffix)
    )


def parse_chunk_uri(uri: Column, root: str) -> list[Column]:
    """Extract a chunk's ``file_name`` and ``first_line`` from the file URI reported by Spark."""
    return _parse_chunk_path(_percent_decode(uri), root)


def stage_files(
    df: DataFrame, folder: str, save_fn: Callable[[DataFrameWriter, str], None]
) -> None:
    """Atomically stage rows keyed by :func:`build_chunk_key` as files, never overwriting existing ones."""
    spark = df.sparkSession
    target_dir = Folder(spark, folder)
    temp_dir = ManagedFolder(spark, folder, "_drafts")
    staged_name = temp_dir.name.replace("_drafts", "staged")
    try:
        save_fn(
            df.write.partitionBy("piece").option("maxRecordsPerFile", 0),
            f"{temp_dir.path}/{staged_name}",
        )
        existing_df = list_files(spark, folder).listing
        if not existing_df.isEmpty():
            if (
                conflict := list_files(spark, temp_dir.path)
                .listing.join(existing_df, "file_name", "left_semi")
                .head()
            ):
                raise FileExistsError(f"{target_dir.path}/{conflict.file_name}")
        target_dir.move(f"{temp_dir.name}/{staged_name}", staged_name)
    finally:
        temp_dir.remove()


def build_chunk_key(file_name: Column, first_line: Column) -> Column:
    """Build the partition column that :func:`stage_files` uses to assign rows to chunks."""
    return F.concat(file_name, F.lit("@"), first_line.cast("string")).alias("piece")


def copy_hidden_files(
    spark: SparkSession, folder: str, suffix: str, staging_path: str
) -> None:
    """Copy each hidden file that Spark would skip to ``staging_path``, unless it is already staged there."""
    staging_dir = Folder(spark, staging_path)
    staging_dir.create()
    for name, path in _list_unstaged_files(Folder(spark, folder), suffix):
        if re.search(_HIDDEN_FILE_PATTERN, name):
            _ensure_staged_copy(name, path, staging_dir)


def has_staged_copy(uri: Column, file_name: Column) -> Column:
    """Check whether ``uri`` is the original of a file that :func:`copy_hidden_files` copies.

    Spark skips most of these hidden files, but still lists a few.
    """
    return file_name.rlike(_HIDDEN_FILE_PATTERN) & ~F.substring_index(
        uri, "/", -3
    ).rlike(_CHUNK_PATTERN)


def _list_unstaged_files(root: Folder, suffix: str) -> Iterator[tuple[str, str]]:
    names = root.walk(skip=re.compile(f"{_STAGED}|{_DRAFTS}").fullmatch)
    return ((name, f"{root.path}/{name}") for name in names if name.endswith(suffix))


def _ensure_staged_copy(name: str, path: str, staging_dir: Folder) -> str:
    chunk_dir = f"staged-{hashlib.sha256(name.encode()).hexdigest()[:32]}/piece={quote(name, safe='')}@1"
    # Keep the file extension, since readers use it to detect the compression codec.
    copy_path = f"{chunk_dir}/part-copy{re.search(r'(\.\w+)?\Z', name)[0]}"
    if not staging_dir.exists(copy_path):
        staging_dir.copy_in(path, copy_path)
    return f"{staging_dir.path}/{copy_path}"


def _parse_chunk_path(path: Column, root: str) -> list[Column]:
    path_suffix = F.substring_index(path, "/", -3)
    first_line = F.regexp_extract(path_suffix, _CHUNK_PATTERN, 2)
    relative_path = F.substr(
        F.regexp_replace(path, _SCHEME_AND_HOST_PATTERN, ""),
        F.lit(len(re.sub(_SCHEME_AND_HOST_PATTERN, "", root)) + 2),
    )
    is_staged = first_line != ""
    return [
        F.when(
            is_staged, _percent_decode(F.regexp_extract(path_suffix, _CHUNK_PATTERN, 1))
        )
        .otherwise(relative_path)
        .alias("file_name"),
        F.when(is_staged, first_line.cast("bigint")).otherwise(1).alias("first_line"),
    ]


def _percent_decode(text: Column) -> Column:
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)
