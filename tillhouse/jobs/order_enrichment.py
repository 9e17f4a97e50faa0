"""Clean order files, enrich them with customer and product details, and partition them by category."""

from __future__ import annotations

import logging
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_amount, money_sum
from tillhouse.functions.parsing import parse_time
from tillhouse.functions.text import null_if_empty
from tillhouse.operators.joins import join_dimensions
from tillhouse.sources.csv_files import PLAIN_CSV, CsvFormat
from tillhouse.sources.json_files import read_records
from tillhouse.sources.parquet_files import publish

log = logging.getLogger(__name__)

ORDER_FILE_SCHEMA = (
    "order_id bigint, customer_id bigint, product_id bigint, quantity int, price decimal(10,2),"
    " order_timestamp string, status string"
)
CUSTOMER_FILE_SCHEMA = (
    "customer_id bigint, name string, city string, signup_date string"
)
PRODUCT_FILE_SCHEMA = "product_id bigint, product_name string, category string"


class EnrichmentResult(NamedTuple):
    """The stored orders and their total revenue."""

    orders: DataFrame
    total_revenue: Decimal | None


def build_enriched_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Left-join orders with a non-null price, regardless of status, to customers and products."""
    priced_orders = orders.where(F.isnotnull("price")).withColumn(
        "order_timestamp", parse_time("order_timestamp")
    )
    dim_product = products.withColumn("category", null_if_empty("category"))
    dim_customer = customers.withColumn("city", F.upper("city"))
    joined = join_dimensions(
        priced_orders, {"product_id": dim_product, "customer_id": dim_customer}, "left"
    )
    return joined.select(
        "order_id",
        "name",
        "city",
        "signup_date",
        "product_name",
        "category",
        "quantity",
        "price",
        "order_timestamp",
        F.to_date("order_timestamp").alias("order_date"),
        "status",
        line_amount().alias("total_amount"),
    )


def enrich_order_files(
    spark: SparkSession,
    orders: str,
    customers: str,
    products: str,
    output: str,
    csv_format: CsvFormat = PLAIN_CSV,
) -> EnrichmentResult:
    """Enrich orders with customer and product details, and write them partitioned by category.

    Orders and products are CSV and customers are JSON Lines. Existing output is overwritten.
    """
    enriched = build_enriched_orders(
        csv_format.read(spark, orders, ORDER_FILE_SCHEMA),
        read_records(spark, customers, CUSTOMER_FILE_SCHEMA),
        csv_format.read(spark, products, PRODUCT_FILE_SCHEMA),
    )
    published = publish(enriched, output, folder_per="category")
    (revenue,) = published.agg(money_sum("total_amount")).first()
    log.info("enriched orders are worth %s", revenue)
    return EnrichmentResult(published, revenue)
