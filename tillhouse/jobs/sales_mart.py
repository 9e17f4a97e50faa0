"""Build the denormalized sales mart that analysts query, and its standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_amount, money_sum
from tillhouse.operators.joins import join_dimensions, spread_join
from tillhouse.operators.ordering import ascending, descending, top
from tillhouse.operators.profiling import missing_values
from tillhouse.sources.parquet_files import publish, publish_all


def sales_mart(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Left-join orders to customers and products. A null quantity defaults to 1."""
    sales = (
        orders.select(
            "order_id", "order_date", "customer_id", "product_id", "quantity", "price"
        )
        .fillna({"quantity": 1})
        .withColumn("revenue", line_amount())
    )
    dim_product = products.select("product_id", "product_name", "category")
    dim_customer = customers.select(
        "customer_id", F.col("name").alias("customer_name"), "region"
    )
    joined = join_dimensions(
        sales, {"product_id": dim_product, "customer_id": dim_customer}, "left"
    )
    return joined.select(
        *sales.columns, "customer_name", "region", "product_name", "category"
    )


def build_mart_reports(mart: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Return the standard reports, keyed by name."""
    revenue = money_sum("revenue").alias("revenue")
    product_revenue = mart.groupBy("product_name").agg(revenue)
    return {
        "revenue_per_region": mart.groupBy("region").agg(revenue),
        "revenue_per_month": mart.groupBy(F.month("order_date").alias("month")).agg(
            revenue
        ),
        "best_products": top(
            product_revenue, [*descending("revenue"), *ascending("product_name")], 2
        ),
        "customer_totals": mart.groupBy("customer_id", "customer_name").agg(
            revenue, F.count("order_id").alias("orders")
        ),
        "missing_values": missing_values(mart),
        "unsold_products": spread_join(products, mart, "product_id", "left_anti"),
    }


def build_sales_mart(
    orders: DataFrame, customers: DataFrame, products: DataFrame, output: str
) -> DataFrame:
    """Write the mart, publish its ``reports`` from the stored rows, and return the stored mart."""
    mart = publish(sales_mart(orders, customers, products), f"{output}/mart")
    publish_all(
        orders.sparkSession, build_mart_reports(mart, products), f"{output}/reports"
    )
    return mart
