"""Combine customer files, order files, API users and database transactions into a deduplicated extract."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.jobs.api_ingest import USERS, parse_users
from tillhouse.jobs.ledger_extract import TRANSACTION_COLUMNS
from tillhouse.operators.cleaning import select_existing
from tillhouse.operators.profiling import value_counts
from tillhouse.operators.sets import union_with_source
from tillhouse.runtime import format_run_timestamp, run_concurrently, utc_now, written
from tillhouse.sources.api_clients import ApiClient
from tillhouse.sources.csv_files import FREE_TEXT_CSV, CsvFormat
from tillhouse.sources.json_files import read_records

log = logging.getLogger(__name__)

CUSTOMER_FILE_FORMAT = CsvFormat(empty_text_is_null=True, multi_line=True)
CUSTOMER_FILE_SCHEMA = (
    "customer_id bigint, name string, email string, city string, tier string"
)
ORDER_FILE_SCHEMA = (
    "order_id bigint, customer_id bigint, product_id bigint, quantity int, price decimal(10,2),"
    " status string"
)


@dataclass(frozen=True)
class Sources:
    """Extract inputs: customer and order folders, an API client with its requests, and a database table."""

    customer_files: str
    order_files: str
    api: ApiClient
    user_requests: DataFrame
    transactions: DataFrame
    orders_are_arrays: bool = False


class ExtractResult(NamedTuple):
    """The merged rows, their CSV export path, and row counts per source in descending order."""

    rows: DataFrame
    path: str
    rows_per_source: dict[str, int]


def gather_sources(spark: SparkSession, sources: Sources, output: str) -> ExtractResult:
    """Union the sources with a ``source`` column, deduplicate, and export to a timestamped path.

    An API failure is logged and the API is skipped; a failure in any other source fails the run.
    """
    started_at = utc_now()
    tables = {
        "file:customers": CUSTOMER_FILE_FORMAT.read(
            spark, sources.customer_files, CUSTOMER_FILE_SCHEMA
        ),
        "file:orders": read_records(
            spark, sources.order_files, ORDER_FILE_SCHEMA, sources.orders_are_arrays
        ),
        "db:transactions": select_existing(sources.transactions, TRANSACTION_COLUMNS),
    }
    try:
        users = parse_users(sources.api.send(USERS, sources.user_requests))
        api_customers = users.select(F.col("id").alias("customer_id"), "name", "email")
        tables["api:users"] = written(api_customers, "api-users")
    except Exception:
        log.exception("the API failed; going on without its users")

    merged = union_with_source(tables, "source").distinct()
    extract = written(
        merged.withColumn("ingested_at", timestamp_ntz_literal(started_at)),
        "merged-sources",
    )
    path = f"{output}/merged_{format_run_timestamp(started_at)}"
    _, counts = run_concurrently(
        spark,
        partial(FREE_TEXT_CSV.write, extract, path, "error"),
        value_counts(extract, "source").collect,
    )
    log.info("wrote %s with rows per source %s", path, dict(counts))
    return ExtractResult(extract, path, dict(counts))
