"""Build the retail warehouse from staged files: a raw zone, a curated zone and a report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.numbers import money_sum
from tillhouse.retail import star
from tillhouse.sources.csv_files import FREE_TEXT_CSV, PLAIN_CSV
from tillhouse.sources.parquet_files import publish, publish_all

TOP_PRODUCTS_VIEW = "top_products"

# Sales files are by far the largest. They contain no free text, so they can be split across tasks.
STAGED_TABLES = {
    "sales": (
        PLAIN_CSV,
        "order_id bigint, order_date date, customer_id bigint, product_id bigint, quantity int",
    ),
    "customers": (FREE_TEXT_CSV, "customer_id bigint, name string, region string"),
    "products": (
        FREE_TEXT_CSV,
        "product_id bigint, product_name string, category string, price decimal(10,2)",
    ),
}


@dataclass(frozen=True)
class WarehouseTables:
    """The stored curated tables and top products report."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame
    top_products: DataFrame


def build_warehouse(spark: SparkSession, stage: str, warehouse: str) -> WarehouseTables:
    """Rebuild every table from the ``sales``, ``customers`` and ``products`` CSV folders in ``stage``.

    Also write the top five product names by revenue and register them as the ``top_products`` temp view.
    """
    staged = {
        name: csv_format.read(spark, f"{stage}/{name}", schema)
        for name, (csv_format, schema) in STAGED_TABLES.items()
    }
    raw = publish_all(spark, staged, f"{warehouse}/raw")
    curated = {
        "dim_customer": star.build_customer_dimension(raw["customers"]),
        "dim_product": star.build_product_dimension(raw["products"]),
        "dim_date": star.build_order_date_dimension(raw["sales"]),
        "fact_sales": star.build_sales_fact(raw["sales"], raw["products"]),
    }
    tables = publish_all(spark, curated, f"{warehouse}/curated")
    revenue = (
        tables["fact_sales"]
        .groupBy("product_id")
        .agg(money_sum("total_amount").alias("revenue"))
    )
    top_products = star.get_top_product_names(revenue, tables["dim_product"])
    report = publish(top_products, f"{warehouse}/reporting/{TOP_PRODUCTS_VIEW}")
    report.createOrReplaceTempView(TOP_PRODUCTS_VIEW)
    return WarehouseTables(**tables, top_products=report)
