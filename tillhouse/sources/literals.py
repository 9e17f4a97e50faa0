"""Build small DataFrames from Python values, such as lookup tables, thresholds and run results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return a ``StructType`` unchanged."""
    return DataType.fromDDL(schema) if isinstance(schema, str) else schema


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with the rows embedded in the query plan, so Spark knows its exact size."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
