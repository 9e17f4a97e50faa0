"""Column alignment and schema inference for CSV files that each have their own header on line 1.

Spark's CSV reader applies one header to all files, and silently swaps values when a file has a
different column order. This module matches each line to its own file's header, using a single
query plan for any number of files and layouts. Lines with malformed quoting are dropped. Input can
be raw lines or the output of :func:`split_lines`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_match
from tillhouse.functions.parsing import parse_date, split_csv
from tillhouse.functions.text import (
    identifier,
    full_match,
    null_if_empty,
    snake_case,
    strip,
)
from tillhouse.operators.cleaning import (
    coerce_types,
    compute_once,
    require_unique_names,
)
from tillhouse.operators.documents import explode_with_position
from tillhouse.operators.joins import spread_join
from tillhouse.runtime import materialize_for_stats, repartition_small_input

# Type codes for individual values, from narrowest to widest.
_INTEGER, _DOUBLE, _DATE, _STRING = range(4)


def split_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with a ``fields`` array, which is null if the quoting is malformed."""
    return compute_once(lines, "fields", split_csv("line")).drop("line")


def align_by_header(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``file_name`` and the requested columns of every record as trimmed strings.

    Header names are matched in snake case, using the first occurrence of any duplicate. A value is
    null if it is empty, its line has too few fields, or its file has no such column.
    """
    headers = _select_headers(lines).select(
        "file_name", F.transform("fields", snake_case).alias("names")
    )
    indexes = F.transform(
        F.lit(list(columns)), lambda name: F.array_position("names", name) - 1
    )
    layouts = headers.select("file_name", indexes.cast("array<int>").alias("indexes"))
    joined_df = spread_join(
        _select_records(lines),
        materialize_for_stats(layouts, "headers"),
        "file_name",
        right_is_unique=True,
    )
    aligned_fields = F.array(
        *(_stripped_field(F.get("indexes", index)) for index in range(len(columns)))
    )
    values = (
        null_if_empty(F.get("texts", index)).alias(name)
        for index, name in enumerate(columns)
    )
    return compute_once(_with_fields(joined_df), "texts", aligned_fields).select(
        "file_name", *values
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Return the normalized name and narrowest compatible type of each column in each file.

    Supported types are ``bigint``, ``double``, ``date`` and ``string``. All lines are scanned.
    """
    cells = explode_with_position(
        _with_fields(_select_records(lines)), "fields", "position", "text"
    )
    value = F.col("value")
    type_code = first_match(
        [
            (value == "", None),
            (full_match(value, r"-?[0-9]{1,18}"), _INTEGER),
            (full_match(value, r"-?[0-9]+(?:\.[0-9]+)?"), _DOUBLE),
            (parse_date(value).isNotNull(), _DATE),
        ],
        _STRING,
    )
    type_stats = (
        cells.withColumn("value", strip("text"))
        .withColumn("kind", type_code)
        .groupBy("file_name", "position")
        .agg(
            F.count("kind").alias("values"),
            F.min("kind").alias("low"),
            F.max("kind").alias("high"),
        )
    )
    min_type, max_type = F.col("low"), F.col("high")
    type_rules = [
        (max_type == _INTEGER, "bigint"),
        (max_type == _DOUBLE, "double"),
        ((min_type == _DATE) & (max_type == _DATE), "date"),
    ]
    header_fields = explode_with_position(
        _select_headers(lines), "fields", "position", "raw_name"
    )
    return header_fields.join(type_stats, ["file_name", "position"], "left").select(
        "file_name",
        "position",
        "raw_name",
        identifier("raw_name").alias("column_name"),
        first_match(type_rules, "string").alias("inferred_type"),
        F.coalesce("values", F.lit(0)).alias("value_count"),
    )


def read_inferred(lines: DataFrame, file_name: str) -> DataFrame:
    """Return one file's records with normalized column names and inferred types.

    Raises ``NameCollisionError`` if two header fields normalize to the same name.
    """
    file_lines = lines.where(F.col("file_name") == file_name)
    columns = infer_columns(file_lines).orderBy("position").collect()
    if not columns:
        raise ValueError(f"{file_name} has no readable header")
    require_unique_names([column.column_name for column in columns])
    raw_df = _with_fields(_select_records(file_lines)).select(
        *(
            null_if_empty(_stripped_field(column.position - 1)).alias(
                column.column_name
            )
            for column in columns
        )
    )
    return coerce_types(
        raw_df, {column.column_name: column.inferred_type for column in columns}
    )


def _select_headers(lines: DataFrame) -> DataFrame:
    return _with_fields(lines.where("line_no = 1")).select("file_name", "fields")


def _select_records(lines: DataFrame) -> DataFrame:
    return repartition_small_input(lines.where("line_no > 1").drop("line_no"))


def _with_fields(lines: DataFrame) -> DataFrame:
    return (lines if "fields" in lines.columns else split_lines(lines)).where(
        F.isnotnull("fields")
    )


def _stripped_field(index: Column | int) -> Column:
    return strip(F.get("fields", index))
