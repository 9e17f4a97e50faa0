"""Star schema: dimension tables, the sales fact table at list price, and revenue rollups.

Dimensions are deduplicated on all columns, not on the key. A product ID with several catalogue
rows therefore fans out to several fact rows per order, and each fact row is counted once per
matching dimension row, exactly as in a direct join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_id, month_name
from tillhouse.functions.numbers import line_amount, money_sum
from tillhouse.operators.joins import spread_join
from tillhouse.operators.ordering import ascending, descending, top

FACT_ORDER_COLUMNS = ("order_id", "order_date", "customer_id", "product_id", "quantity")


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Return distinct customers with their name and home region."""
    return customers.select("customer_id", "name", "region").distinct()


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Return distinct products with their name, category and list price."""
    return products.select("product_id", "product_name", "category", "price").distinct()


def build_order_date_dimension(orders: DataFrame) -> DataFrame:
    """Return each distinct order date, including null, with its year, month and day."""
    order_dates = orders.select("order_date").distinct()
    return order_dates.select(
        "order_date",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.dayofmonth("order_date").alias("day"),
    )


def build_calendar_from_bounds(
    bounds_df: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Build a dense date dimension from the inclusive bounds in a single-row DataFrame."""
    date_col = "calendar_date"
    return bounds_df.select(
        F.explode(F.sequence(start_date, end_date)).alias(date_col)
    ).select(
        date_id(date_col).alias("date_id"),
        date_col,
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        month_name(date_col).alias("month_name"),
        F.dayofmonth(date_col).alias("day"),
        F.quarter(date_col).alias("quarter"),
    )


def build_calendar_between(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build a dense date dimension from ``start_date`` to ``end_date``, inclusive."""
    return build_calendar_from_bounds(
        spark.range(1), F.lit(start_date), F.lit(end_date)
    )


def build_sales_fact(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add the list ``price`` and ``total_amount`` to orders, dropping those with no matching product."""
    joined_df = spread_join(
        orders, products.select("product_id", "price"), "product_id"
    )
    return joined_df.select(
        *orders.columns, "price", line_amount().alias("total_amount")
    )


def compute_unit_revenue(products: DataFrame) -> DataFrame:
    """Compute the sales fact revenue per ordered unit of each product ID, as ``worth``."""
    return products.groupBy("product_id").agg(F.sum("price").alias("worth"))


def sum_units_by_product(orders: DataFrame) -> DataFrame:
    """Sum the ordered ``units`` per product ID. ``orders`` may be a streaming DataFrame."""
    return orders.groupBy("product_id").agg(F.sum("quantity").alias("units"))


def compute_revenue_by_product(units: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the sales fact's ``revenue`` per product ID without building the fact table.

    Summing quantity times price over all pairs of an order and a catalogue row is the same as
    multiplying the two sums, so orders are pre-aggregated to one row per product before the join.
    """
    joined_df = units.join(compute_unit_revenue(products), "product_id")
    return joined_df.select(
        "product_id", line_amount("units", "worth").alias("revenue")
    )


def roll_up_revenue(
    revenue: DataFrame, dimension: DataFrame, join_key: str, attribute: str
) -> DataFrame:
    """Aggregate revenue by a dimension attribute. ``revenue`` must have one row per join key."""
    joined_df = spread_join(
        dimension.select(join_key, attribute), revenue, join_key, right_is_unique=True
    )
    return joined_df.groupBy(attribute).agg(money_sum("revenue").alias("revenue"))


def get_top_product_names(
    revenue: DataFrame, dimension: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top product names by revenue, given the revenue per product ID."""
    revenue_by_name = roll_up_revenue(revenue, dimension, "product_id", "product_name")
    return top(
        revenue_by_name, [*descending("revenue"), *ascending("product_name")], limit
    )
