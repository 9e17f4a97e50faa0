"""Read and write text files as DataFrames of ``file_name``, ``line_no`` and ``line`` (or its parsed columns)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import strip_suffix_or_null
from tillhouse.operators.joins import spread_join
from tillhouse.operators.sets import union_by_name
from tillhouse.runtime import materialize_for_stats, get_shuffle_partitions, written
from tillhouse.sources.file_sets import (
    STAGED_FILES,
    FileSet,
    copy_hidden_files,
    has_staged_copy,
    parse_chunk_uri,
    build_chunk_key,
    stage_files,
)
from tillhouse.sources.folders import NO_CHECKSUM_FILES, Folder
from tillhouse.sources.literals import literal_table

LINES_PER_CHUNK = 100_000

_SPLIT_KEY = ["address", "split_start"]

# Replaces the ``line`` column with its parsed columns, preserving every row and all other columns.
Parser = Callable[[DataFrame], DataFrame]


def unparsed(lines: DataFrame) -> DataFrame:
    """Return the lines unchanged (the identity parser)."""
    return lines


def read_lines(
    spark: SparkSession, files: FileSet, parser: Parser = unparsed
) -> DataFrame:
    """Read and parse all lines, including blank ones, numbering them from 1 within each file."""
    if not files:
        return parser(
            literal_table(spark, [], "file_name string, line_no bigint, line string")
        )
    raw_lines = files.read(
        lambda reader, paths, _: _with_split_metadata(reader.text(paths, lineSep="\n"))
    )
    return _parse_and_number_lines(raw_lines, files.folder, parser, F.lit(True))


class WatchedFolder:
    """Streaming source for a folder's files with a given suffix. Hidden files are read via ``staging_dir``."""

    def __init__(
        self, spark: SparkSession, folder: str, suffix: str, staging_dir: str
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, folder).path
        self._suffix = suffix
        self._copies = staging_dir

    def copy_hidden(self) -> None:
        """Stage copies of hidden files so the stream can read them. Call periodically while it runs."""
        copy_hidden_files(self._spark, self._root, self._suffix, self._copies)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of raw lines. Pass its micro-batches to :meth:`lines`."""
        self.copy_hidden()
        glob_pattern = f"{{*{self._suffix},{STAGED_FILES}}}"
        reader = self._spark.readStream.options(
            **NO_CHECKSUM_FILES, pathGlobFilter=glob_pattern, recursiveFileLookup=True
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return union_by_name(
            _with_split_metadata(reader.text(folder, lineSep="\n"))
            for folder in (self._root, self._copies)
        )

    def lines(self, batch: DataFrame, parser: Parser = unparsed) -> DataFrame:
        """Parse and number the lines of a micro-batch, with the same output as :func:`read_lines`."""
        file_name = F.col("file_name")
        return _parse_and_number_lines(
            batch,
            self._root,
            parser,
            file_name.endswith(self._suffix)
            & ~has_staged_copy(F.col("address"), file_name),
        )


def _with_split_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("address"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.coalesce(strip_suffix_or_null("value", "\r"), "value").alias("line"),
    )


def _parse_and_number_lines(
    raw_lines: DataFrame, root: str, parser: Parser, file_filter: Column
) -> DataFrame:
    """Parse lines and number them within each file, while still reading large files in parallel.

    The files are read and parsed once and the result is materialized, so downstream steps see the
    same rows even if the files change. Each task numbers the rows of its own split, and the row
    counts of the preceding splits determine its offset.
    """
    parsed = written(
        parser(raw_lines.withColumn("_id", F.monotonically_increasing_id())),
        "parsed-lines",
    )
    splits = parsed.groupBy(*_SPLIT_KEY).agg(
        F.min("_id").alias("first_id"), F.count("*").alias("lines")
    )
    splits = splits.select("*", *parse_chunk_uri(F.col("address"), root)).where(
        file_filter
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("address").orderBy("split_start")
    ) - F.col("lines")
    line_offset = F.col("first_line") + preceding_line_count - F.col("first_id")
    offsets = materialize_for_stats(
        splits.select(*_SPLIT_KEY, "file_name", line_offset.alias("_shift")), "splits"
    )
    return spread_join(parsed, offsets, _SPLIT_KEY, right_is_unique=True).select(
        "file_name",
        (F.col("_id") + F.col("_shift")).alias("line_no"),
        *parsed.drop(*_SPLIT_KEY, "_id").columns,
    )


def write_lines(
    lines: DataFrame, folder: str, piece_lines: int = LINES_PER_CHUNK
) -> None:
    """Stage numbered lines as new files named by ``file_name``, split into chunks for parallel writes."""
    first_line = F.col("line_no") - (F.col("line_no") - 1) % piece_lines
    chunks = (
        lines.select("*", build_chunk_key(F.col("file_name"), first_line))
        .repartition(get_shuffle_partitions(lines.sparkSession), "piece")
        .sortWithinPartitions("piece", "line_no")
    )
    stage_files(
        chunks.select("line", "piece"),
        folder,
        lambda writer, path: writer.text(path, lineSep="\r\n"),
    )
