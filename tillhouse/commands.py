"""CLI command handlers for jobs that need more than input and output paths.

The first line of each docstring is the command's help text, and the parameters are its options.
"""

from __future__ import annotations

import json
import logging
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import warehouse as warehouse_job
from tillhouse.jobs.api_ingest import USERS, ApiIngest
from tillhouse.jobs.backfill import PartitionedStore
from tillhouse.jobs.constrained_star import load_star
from tillhouse.jobs.daily_orders import DailyOrderLoader
from tillhouse.jobs.dead_letters import route_dead_letters
from tillhouse.jobs.high_water import IncrementalExtract
from tillhouse.jobs.json_loads import load_order_documents
from tillhouse.jobs.log_report import summarise_logs
from tillhouse.jobs.multi_source import Sources, gather_sources
from tillhouse.jobs.order_loader import LoaderConfig, OrderLoader
from tillhouse.jobs.quality_run import assess_retail_tables, publish_assessment
from tillhouse.jobs.sales_mart import build_sales_mart
from tillhouse.jobs.typed_copy import TypedTable
from tillhouse.jobs.weather import publish_weather
from tillhouse.plans.catalog import reports
from tillhouse.retail.standards import order_rules
from tillhouse.runtime import utc_now
from tillhouse.sources.api_clients import LiveApi, RecordedApi, http_get
from tillhouse.sources.catalog_tables import publish_table
from tillhouse.sources.database import Database
from tillhouse.sources.dataset import read_sales_tables, read_table, stream_table
from tillhouse.sources.literals import literal_table
from tillhouse.streaming.error_delivery import ErrorDelivery
from tillhouse.streaming.failure_alarms import FailureAlarms
from tillhouse.streaming.order_files import OrderIngest, OrderUpsert
from tillhouse.streaming.top_products import LiveTopProducts

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50


def report(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    """Show the first rows of a named report, or write the full report as Parquet to a new directory."""
    report_df = reports()[name](spark, data_dir)
    if output is None:
        _show(report_df)
    else:
        report_df.write.parquet(output)


def build_warehouse(spark: SparkSession, stage: str, warehouse: str) -> None:
    """Rebuild the raw and curated tables from staged CSV files, and show the top products."""
    _show(warehouse_job.build_warehouse(spark, stage, warehouse).top_products)


def build_mart(spark: SparkSession, data_dir: str, output: str) -> None:
    """Rebuild the wide sales mart and its standard reports."""
    build_sales_mart(*read_sales_tables(spark, data_dir), output)


def build_star(
    spark: SparkSession, data_dir: str, output: str, period: list[date]
) -> None:
    """Rebuild the star schema, quarantining rows that violate its key constraints."""
    validation_df = load_star(*read_sales_tables(spark, data_dir), output, *period)
    _show(validation_df.groupBy("verdict").count())


def load_orders(spark: SparkSession, config: str, dry_run: bool) -> None:
    """Upsert pending order files using the settings in a JSON config file."""
    loader = OrderLoader(spark, LoaderConfig(**_read_config(config)))
    _show(loader.validate() if dry_run else loader.run())


def load_daily(
    spark: SparkSession, folder: str, warehouse: str, days: list[date] | None
) -> None:
    """Append the daily order files for the given dates, or all files not yet loaded."""
    DailyOrderLoader(spark, folder, warehouse).load(days)


def copy_typed(
    spark: SparkSession, stage: str, table: str, format_name: str, on_error: str
) -> None:
    """Copy newly staged files into a typed table, and show each file's load status."""
    _show(TypedTable(spark, table, format_name).copy_from(stage, on_error))


def backfill(
    spark: SparkSession, delivery: str, store: str, column: str, run_no: int
) -> None:
    """Backfill a partitioned table from Parquet input, rewriting only the affected partitions."""
    source_df = spark.read.parquet(delivery)
    _show(
        PartitionedStore(spark, store, source_df.schema, column)
        .backfill(source_df, run_no)
        .orderBy(column)
    )


def publish_to_catalog(
    spark: SparkSession, rows: str, database: str, schema: str, table: str, mode: str
) -> None:
    """Write Parquet data to a catalog table, creating the table if it does not exist."""
    publish_table(spark.read.parquet(rows), database, schema, table, mode)


def load_documents(spark: SparkSession, data_dir: str, output: str) -> None:
    """Reload the raw order documents and flatten them into order lines."""
    load_order_documents(read_table(spark, data_dir, "order_documents"), output)


def extract_table(
    spark: SparkSession,
    config: str,
    table: str,
    key: str,
    version: str,
    output: str,
    chunks: int,
    full: bool,
) -> None:
    """Append the rows of a database table that changed since the last extract."""
    source_df = Database(**_read_config(config)).read_in_chunks(
        spark, table, key, chunks
    )
    batch_df = IncrementalExtract(spark, output, table, source_df.schema, version).run(
        source_df, full
    )
    log.info("extracted %d rows of %s", batch_df.count(), table)


def ingest_api(spark: SparkSession, config: str, output: str) -> None:
    """Fetch users, posts and comments for the sites listed in a JSON config file."""
    settings = _read_config(config)
    url_templates = settings["addresses"]
    fetch = http_get(
        lambda site, endpoint, arg: url_templates[endpoint].format(site=site, arg=arg)
    )
    ingest = ApiIngest(LiveApi(fetch, **settings.get("client", {})), output)
    sites_df = literal_table(
        spark,
        [(site, 0) for site in set(settings["sites"])],
        "site_id bigint, arg bigint",
    )
    ingest.users(sites_df)
    ingest.comments(ingest.posts(sites_df))


def merge_sources(
    spark: SparkSession, customers: str, orders: str, data_dir: str, output: str
) -> None:
    """Merge customer and order files with the API responses and payment transactions in a data directory."""
    api = RecordedApi(read_table(spark, data_dir, "api_responses"))
    payments_df = read_table(spark, data_dir, "payment_txns")
    gather_sources(
        spark, Sources(customers, orders, api, api.requests(USERS), payments_df), output
    )


def export_weather(spark: SparkSession, data_dir: str, output: str) -> None:
    """Publish the weather payloads in a data directory as hourly rows, with run metrics."""
    publish_weather(
        spark, lambda: read_table(spark, data_dir, "weather_payloads"), output
    )


def count_log_levels(spark: SparkSession, location: str) -> None:
    """Count log entries by level."""
    summarise_logs(spark, location).levels.show()


def check_quality(
    spark: SparkSession, data_dir: str, output: str, now: datetime | None
) -> None:
    """Run the data quality and SLA checks, write the report and show the alerts."""
    assessment = publish_assessment(
        assess_retail_tables(spark, data_dir, now or utc_now()), output
    )
    _show(assessment.summary)
    _show(assessment.alerts)


def screen_orders(spark: SparkSession, data_dir: str, output: str) -> None:
    """Validate orders and split them into valid and dead-letter records."""
    orders_df, customers_df, _ = read_sales_tables(spark, data_dir)
    routed_dfs = route_dead_letters(
        orders_df, order_rules(customers_df), "retail_orders", output
    )
    log.info(
        "%d orders are clean and %d are dead letters",
        *(df.count() for df in routed_dfs),
    )


def stream_orders(
    spark: SparkSession, landing: str, output: str, upsert: bool, every: str | None
) -> None:
    """Stream incoming order files, appending to a record log or upserting into the orders table."""
    (OrderUpsert if upsert else OrderIngest)(spark, landing, output).run(every)


def stream_top_products(
    spark: SparkSession, data_dir: str, output: str, every: str | None
) -> None:
    """Update the top five products as files are added to the orders table."""
    stream = LiveTopProducts(spark, output)
    products_df = read_table(spark, data_dir, "retail_products")
    stream.run(stream_table(spark, data_dir, "retail_orders"), products_df, every)
    _show(stream.ranking.read())


def stream_alarms(
    spark: SparkSession, data_dir: str, output: str, every: str | None
) -> None:
    """Raise alarms for failing job steps as files are added to the metrics table."""
    stream = FailureAlarms(spark, output)
    stream.run(stream_table(spark, data_dir, "job_metrics"), every)
    _show(stream.alarms())


def stream_errors(
    spark: SparkSession, data_dir: str, output: str, every: str | None
) -> None:
    """Deduplicate and deliver error messages as files are added to the errors table."""
    ErrorDelivery(spark, output).run(
        stream_table(spark, data_dir, "error_events"), every
    )


def _read_config(path: str) -> dict:
    return json.loads(Path(path).read_text())


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
