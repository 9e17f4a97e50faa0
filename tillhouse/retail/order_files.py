"""Record layouts for order upsert files, and the current-state table they are applied to."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_matching, parse_time
from tillhouse.operators.records import Field, RecordLayout
from tillhouse.sources.stored_tables import RangePartitionedTable

CSV_SUFFIX = ".csv"

ORDER_SCHEMA = (
    "order_id bigint, customer_id string, customer_name string, product string, category string,"
    " quantity int, amount decimal(10,2), updated_at timestamp_ntz"
)
ORDER_WITH_LINEAGE_SCHEMA = f"file_name string, line_no bigint, {ORDER_SCHEMA}"

# Order IDs increase over time, so most changes touch only the latest few range partitions.
ORDER_IDS_PER_PARTITION = 10_000_000


def _numeric_field(name: str, pattern: str, data_type: str) -> Field:
    return Field(name, partial(parse_matching, pattern=pattern, data_type=data_type))


ORDER_LAYOUT = RecordLayout(
    (
        _numeric_field("order_id", r"-?[0-9]{1,18}", "bigint"),
        Field("customer_id"),
        Field("customer_name"),
        Field("product"),
        Field("category"),
        _numeric_field("quantity", r"-?[0-9]{1,9}", "int"),
        _numeric_field("amount", r"-?[0-9]{1,8}(?:\.[0-9]{1,2})?", "decimal(10,2)"),
        Field("updated_at", parse_time),
    )
)
KEYED_ORDER_LAYOUT = ORDER_LAYOUT.requiring("order_id")
VERSIONED_ORDER_LAYOUT = ORDER_LAYOUT.requiring("order_id", "updated_at")
QUOTED_ORDER_LAYOUT = replace(ORDER_LAYOUT, quoted=True)


def filter_csv_lines(lines: DataFrame) -> DataFrame:
    """Keep only lines from files with a ``.csv`` extension (case-sensitive)."""
    return lines.where(F.col("file_name").endswith(CSV_SUFFIX))


def skip_header(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file."""
    return lines.where(F.col("line_no") > 1)


def get_current_orders_table(
    spark: SparkSession, path: str, schema: str = ORDER_SCHEMA
) -> RangePartitionedTable:
    """Return the table that stores the current state of each order."""
    return RangePartitionedTable(
        spark, path, schema, F.col("order_id"), ORDER_IDS_PER_PARTITION
    )
