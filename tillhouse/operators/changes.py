"""Insert, update, delete and upsert as DataFrame transformations that return the table's new state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.functions.columns import quoted


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``, filling missing columns with nulls."""
    unknown_columns = [name for name in df.columns if name not in schema.names]
    if unknown_columns:
        raise ValueError(f"the table has no column {', '.join(unknown_columns)}")
    input_columns = set(df.columns)
    return df.select(
        *(
            (F.col(quoted(field.name)) if field.name in input_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema.toNullable()
        )
    )


def update_rows(
    table: DataFrame, values: Mapping[str, Any], where: Column | None = None
) -> DataFrame:
    """Update columns in rows matching ``where``, or in all rows if it is omitted. Types are preserved."""
    condition = F.lit(True) if where is None else where
    return table.withColumns(
        {
            name: F.when(
                condition, F.lit(value).cast(table.schema[name].dataType)
            ).otherwise(F.col(quoted(name)))
            for name, value in values.items()
        }
    )


def delete_rows(table: DataFrame, where: Column | None = None) -> DataFrame:
    """Delete rows matching ``where``, or all rows if it is omitted. Rows where it evaluates to null are kept."""
    return table.where(F.lit(False) if where is None else ~where.eqNullSafe(True))


def upsert_newer(
    table: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version: str,
    batch: str,
    place: str,
) -> DataFrame:
    """Upsert several batches of changes into the table, as if they were applied sequentially.

    ``changes`` has the table's columns, plus ``batch`` to order the batches and ``place`` to order
    the rows within each. Each batch contributes its latest ``version`` per key, taking the first row
    on a tie. New keys are inserted. An existing row is replaced only by a strictly later version, so
    it is kept on a tie or if either version is null. The merge is idempotent.

    All batches are resolved in one aggregation: the first row stored for a key is never replaced if
    its version is null; otherwise the latest version wins.
    """
    candidates = table.withColumn("_new", F.lit(False)).unionByName(
        changes.withColumn("_new", F.lit(True)), allowMissingColumns=True
    )
    latest_first = [
        F.isnull(version),
        _descending_sort_key(version, table.schema[version].dataType),
    ]
    row = F.struct(*map(quoted, table.columns))
    aggregated = candidates.groupBy(*keys).agg(
        F.min_by(row, F.struct("_new", batch, *latest_first, place)).alias("first"),
        F.min_by(row, F.struct(*latest_first, "_new", batch, place)).alias("best"),
    )
    resolved_row = F.when(F.col("first")[version].isNull(), F.col("first")).otherwise(
        F.col("best")
    )
    return aggregated.select(resolved_row.alias("winner")).select("winner.*")


def _descending_sort_key(version: str, data_type: DataType) -> Column:
    """Return a sort key that orders a numeric, date or timestamp version column from latest to earliest."""
    if isinstance(data_type, NumericType):
        return -F.col(version)
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return F.lit("1970-01-01").cast(data_type) - F.col(version)
    raise TypeError(
        f"a version must be a number, date or time, not {data_type.simpleString()}"
    )
