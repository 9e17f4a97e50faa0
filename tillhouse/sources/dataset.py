"""Schemas and readers for the retail tables, stored in one directory as ``<name>.parquet``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import escape_glob_path

# End of the business period, used as the default as-of time for reports.
AS_OF = datetime(2026, 1, 1)

LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "retail_orders": (
        "order_id bigint, customer_id bigint, product_id bigint, order_date date,"
        " order_timestamp string, quantity int, price decimal(10,2), status string,"
        " region string, source_file string"
    ),
    "retail_customers": (
        "customer_id bigint, name string, email string, age int, city string, region string,"
        " country string, tier string, signup_date string"
    ),
    "retail_products": (
        "product_id bigint, product_name string, category string, price decimal(10,2),"
        " stock_quantity int"
    ),
    "payment_txns": (
        "txn_id bigint, order_id bigint, customer_id bigint, product string, payment string,"
        " amount double, status string, created_at string, updated_at string,"
        " committed_at timestamp_ntz"
    ),
    "order_update_lines": LINES_SCHEMA,
    "landing_lines": LINES_SCHEMA,
    "log_lines": LINES_SCHEMA,
    "order_documents": "doc_id bigint, body string",
    "api_responses": (
        "site_id bigint, endpoint string, arg bigint, attempt int, status_code int, body string"
    ),
    "weather_payloads": (
        "payload_id bigint, fetched_at timestamp_ntz, latitude double, longitude double,"
        " hourly struct<time: array<string>, temperature_2m: array<double>,"
        " relative_humidity_2m: array<int>, wind_speed_10m: array<double>>"
    ),
    "job_metrics": (
        "job_name string, metric_name string, value double, unit string, ts timestamp_ntz,"
        " received_at timestamp_ntz"
    ),
    "error_events": (
        "message_id string, ts timestamp_ntz, severity string, source string, error_type string,"
        " error_message string, extra string"
    ),
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob_path(f"{data_dir}/{name}.parquet")
    )


def read_sales_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the orders, customers and products tables, in that order."""
    table_names = ("retail_orders", "retail_customers", "retail_products")
    return [read_table(spark, data_dir, name) for name in table_names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly added files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source requires a literal path to be a directory; a glob can also match a single file.
    return reader.parquet(escape_glob_path(f"{data_dir}/{name}") + ".{parquet}")
