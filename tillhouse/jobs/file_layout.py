"""Rewrite a table's file layout without changing its data, and export it in sorted order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from posixpath import dirname
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import sort_evenly, with_position
from tillhouse.runtime import new_temp_folder, estimate_size_bytes, tidy_scratch
from tillhouse.sources.csv_files import FREE_TEXT_CSV
from tillhouse.sources.folders import Folder, escape_glob_path
from tillhouse.sources.parquet_files import publish

# Sorting takes about ten times the data's on-disk size in memory.
SORTED_PIECE_BYTES = 8 * 1024 * 1024

# Cap the chunk count to keep the query plan small. Larger tables get larger chunks, whose sorts may spill to disk.
MAX_PIECES = 256

_FILE, _FLOORS = "_layout_file", "_layout_floors"


def write_repartitioned(rows: DataFrame, path: str, files: int) -> DataFrame:
    """Write files of similar size using round-robin partitioning."""
    return _rewrite(rows.repartition(files), path)


def write_coalesced(rows: DataFrame, path: str, files: int) -> DataFrame:
    """Compact a stored table into at most ``files`` files without a shuffle."""
    return _rewrite(rows.coalesce(files), path)


@tidy_scratch()
def write_by_key(rows: DataFrame, path: str, files: int, key: str) -> DataFrame:
    """Write sorted files hash-partitioned by ``key``. A hot key produces a large file, so check for skew first."""
    num_chunks = _estimate_chunk_count(rows)
    if num_chunks <= files:
        return _rewrite(rows.repartition(files, key).sortWithinPartitions(key), path)
    _check_output_is_not_input(rows, path)
    assigned_df = rows.withColumn(_FILE, F.pmod(F.hash(key), F.lit(files)))
    return publish(_sort_in_chunks(assigned_df, key, num_chunks), path)


@tidy_scratch()
def write_by_range(rows: DataFrame, path: str, files: int, column: str) -> DataFrame:
    """Write sorted files range-partitioned by ``column``, enabling data skipping for filters on that column."""
    num_chunks = _estimate_chunk_count(rows)
    if num_chunks <= files:
        return _rewrite(
            rows.repartitionByRange(files, column).sortWithinPartitions(column), path
        )
    _check_output_is_not_input(rows, path)
    return publish(
        _sort_in_chunks(
            _assign_range_partitions(rows, files, column), column, num_chunks
        ),
        path,
    )


def _estimate_chunk_count(rows: DataFrame) -> int:
    return min(estimate_size_bytes(rows) // SORTED_PIECE_BYTES, MAX_PIECES)


def _assign_range_partitions(rows: DataFrame, files: int, column: str) -> DataFrame:
    """Add the ``_FILE`` index. Range bounds are materialized because Spark's bounds vary between executions."""
    partitioned_df = rows.select(F.col(column).alias("value")).repartitionByRange(
        files, "value"
    )
    ranges_df = (
        partitioned_df.withColumn(_FILE, F.spark_partition_id())
        .groupBy(_FILE)
        .agg(F.min("value").alias("floor"))
    )
    bounds_df = ranges_df.where(F.col(_FILE) > 0).agg(
        F.collect_list("floor").alias(_FLOORS)
    )
    bounds_df = publish(bounds_df, new_temp_folder(rows.sparkSession, "range-floors"))
    file_index = F.size(
        F.filter(_FLOORS, lambda lower_bound: lower_bound <= F.col(column))
    )
    return (
        rows.withColumn(_FLOORS, bounds_df.scalar())
        .withColumn(_FILE, file_index)
        .drop(_FLOORS)
    )


def _sort_in_chunks(df: DataFrame, column: str, num_chunks: int) -> DataFrame:
    """Return one partition per ``_FILE``, sorted by ``column``, without sorting a whole file in one task.

    Chunks are sorted and written in parallel, then one task per output file reads its chunks sequentially.
    """
    spark = df.sparkSession
    temp_dir = new_temp_folder(spark, "sorted-pieces")
    sort_evenly(df, [F.col(_FILE), F.col(column)], num_chunks).write.parquet(
        temp_dir, partitionBy=_FILE
    )
    reader = spark.read.schema(df.drop(_FILE).schema)
    chunk_uris = sorted(reader.parquet(escape_glob_path(temp_dir)).inputFiles())
    file_dfs = (
        reduce(
            DataFrame.union,
            (reader.parquet(escape_glob_path(unquote(uri))) for uri in group_uris),
        ).coalesce(1)
        for _, group_uris in groupby(
            sorted(chunk_uris, key=_parse_file_index), _parse_file_index
        )
    )
    # Start from an empty read, since Spark collapses a union of only single-partition inputs into one partition.
    return reduce(DataFrame.union, file_dfs, reader.parquet())


def _parse_file_index(piece: str) -> int:
    return int(dirname(piece).rpartition("=")[2])


def _rewrite(rows: DataFrame, path: str) -> DataFrame:
    _check_output_is_not_input(rows, path)
    return publish(rows, path)


def _check_output_is_not_input(rows: DataFrame, path: str) -> None:
    # Spark clears the output path before reading the input, so an in-place overwrite would lose the data.
    output_prefix = f"{urlsplit(Folder(rows.sparkSession, path).path).path}/"
    if any(
        unquote(urlsplit(uri).path).startswith(output_prefix)
        for uri in rows.inputFiles()
    ):
        raise ValueError(f"{path} holds the rows to rewrite; choose another location")


def write_bucketed(
    rows: DataFrame, path: str, buckets: int, key: str, name: str
) -> DataFrame:
    """Create a catalog table bucketed and sorted by ``key``.

    Tables with the same bucket key and bucket count can be joined repeatedly without a shuffle.
    This works best with an evenly distributed key such as the order ID.
    """
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(name, format="parquet", path=path)
    return rows.sparkSession.table(name)


def inspect_layout(
    table_df: DataFrame, clustered_by: str | None, sum_columns: Sequence[str]
) -> DataFrame:
    """Summarize a stored table in one row: non-empty file count, row count and ``<name>_sum`` control totals.

    ``split_values`` counts the values of ``clustered_by`` that span multiple files.
    """
    cluster_col = F.lit(None) if clustered_by is None else F.col(clustered_by)
    total_columns = ["row_count", *(f"{name}_sum" for name in sum_columns)]
    group_stats_df = table_df.groupBy(
        F.col("_metadata.file_path").alias("file"), cluster_col.alias("value")
    ).agg(
        F.count("*").alias("row_count"),
        *(F.sum(name).alias(f"{name}_sum") for name in sum_columns),
    )
    if clustered_by is None:
        split_values = F.lit(None).cast("bigint")
    else:
        split_values = (
            group_stats_df.groupBy("value")
            .count()
            .where("count > 1")
            .agg(F.count("*"))
            .scalar()
        )
    summary_df = group_stats_df.agg(
        F.count_distinct("file").alias("file_count"),
        *(F.sum(name).alias(name) for name in total_columns),
    )
    return summary_df.fillna({"row_count": 0}).select(
        "file_count", split_values.alias("split_values"), *total_columns
    )


def export_sorted(
    rows: DataFrame, order_by: Sequence[Column], path: str, single_file: bool = False
) -> DataFrame:
    """Overwrite ``path`` with CSV files that are globally sorted by ``position`` when read in file name order."""
    numbered_df = with_position(rows, order_by)
    FREE_TEXT_CSV.write(numbered_df, path, single_file=single_file)
    return numbered_df
