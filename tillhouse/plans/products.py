"""Sales reports by product and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_amount, money_sum, unrounded_mean
from tillhouse.operators.joins import (
    complete_grid,
    join_dimensions,
    reconcile,
    spread_join,
)
from tillhouse.operators.ordering import ascending, descending, with_position
from tillhouse.plans.sql_parts import ORDERS_SQL
from tillhouse.sources.dataset import read_table


def product_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products that have orders by total sales, then by units sold."""
    sales = (
        read_table(spark, data_dir, "retail_orders")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("quantity_sold"),
            money_sum(line_amount()).alias("total_sales"),
        )
    )
    product_names = _read_product_attribute(spark, data_dir, "product_name")
    product_sales = spread_join(
        product_names, sales, "product_id", right_is_unique=True
    )
    sort_order = [
        *descending("total_sales", "quantity_sold"),
        *ascending("product_id", "product_name"),
    ]
    return with_position(product_sales, sort_order)


PRODUCT_SALES_RANKING_SQL = f"""
    SELECT row_number() OVER (ORDER BY total_sales DESC, quantity_sold DESC, product_id, product_name)
               AS position, *
    FROM (SELECT product_id, product_name, CAST(sum(quantity) AS BIGINT) AS quantity_sold,
                 sum(amount) AS total_sales
          FROM {ORDERS_SQL}
          JOIN (SELECT DISTINCT product_id, product_name FROM retail_products) USING (product_id)
          GROUP BY ALL)
"""


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue rows for products that were never ordered."""
    products = read_table(spark, data_dir, "retail_products")
    return spread_join(
        products,
        read_table(spark, data_dir, "retail_orders"),
        "product_id",
        "left_anti",
    )


UNSOLD_PRODUCTS_SQL = """
    SELECT * FROM retail_products p
    WHERE NOT EXISTS (FROM retail_orders o WHERE o.product_id = p.product_id)
"""


def category_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts, distinct buyers, units and amounts per product category."""
    orders = read_table(spark, data_dir, "retail_orders").select(
        "product_id",
        "order_id",
        "customer_id",
        "quantity",
        line_amount().alias("amount"),
    )
    return (
        spread_join(
            orders, _read_product_attribute(spark, data_dir, "category"), "product_id"
        )
        .groupBy("category")
        .agg(
            F.count("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("buyers"),
            F.sum("quantity").alias("total_quantity"),
            money_sum("amount").alias("total_amount"),
            unrounded_mean("amount").alias("avg_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


CATEGORY_ORDER_STATS_SQL = f"""
    SELECT category, count(order_id) AS order_count, count(DISTINCT customer_id) AS buyers,
           CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(amount) AS total_amount,
           CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount,
           min(amount) AS min_amount, max(amount) AS max_amount
    FROM {ORDERS_SQL}
    JOIN (SELECT DISTINCT product_id, category FROM retail_products) USING (product_id)
    GROUP BY ALL
"""


def region_category_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and units for every region and category pair, zero-filling pairs with no sales."""
    sales = (
        read_table(spark, data_dir, "retail_orders")
        .where(F.isnotnull("region"))
        .groupBy("product_id", "region")
        .agg(F.count("*").alias("order_rows"), F.sum("quantity").alias("units"))
    )
    categories = _read_product_attribute(spark, data_dir, "category").where(
        F.isnotnull("category")
    )
    totals = (
        spread_join(sales, categories, "product_id")
        .groupBy("region", "category")
        .agg(F.sum("order_rows").alias("order_rows"), F.sum("units").alias("units"))
    )
    dimensions = (
        sales.select("region").distinct(),
        categories.select("category").distinct(),
    )
    return complete_grid(totals, *dimensions).fillna(0)


REGION_CATEGORY_GRID_SQL = """
    WITH cells AS (
        SELECT region, category, count(*) AS order_rows, sum(quantity) AS units
        FROM retail_orders
        JOIN (SELECT DISTINCT product_id, category FROM retail_products) USING (product_id)
        GROUP BY ALL
    )
    SELECT region, category, coalesce(order_rows, 0) AS order_rows,
           CAST(coalesce(units, 0) AS BIGINT) AS units
    FROM (SELECT region, unnest((SELECT list(DISTINCT category) FROM retail_products)) AS category
          FROM (SELECT DISTINCT region FROM retail_orders))
    LEFT JOIN cells USING (region, category)
    WHERE region IS NOT NULL AND category IS NOT NULL
"""


def order_product_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join orders to the product catalogue, labelling unmatched rows from either side."""
    orders = read_table(spark, data_dir, "retail_orders")
    products = read_table(spark, data_dir, "retail_products")
    reconciled = reconcile(
        orders.select("product_id", "order_id", "quantity", "price"),
        products.select("product_id", "product_name", "category"),
        "product_id",
        left_only="order_only",
        right_only="product_only",
    )
    return reconciled.select("side", *reconciled.drop("side").columns)


ORDER_PRODUCT_RECONCILIATION_SQL = """
    SELECT CASE WHEN listed IS NULL THEN 'order_only' WHEN ordered IS NULL THEN 'product_only'
                ELSE 'both' END AS side,
           product_id, order_id, quantity, o.price, product_name, category
    FROM (SELECT *, true AS ordered FROM retail_orders) o
    FULL JOIN (SELECT *, true AS listed FROM retail_products) USING (product_id)
"""


def customer_product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units purchased per customer name and product name.

    Duplicate customer and product rows multiply the units. Their row counts are applied as
    weights, so the join fan-out is never materialized.
    """
    customer_counts = (
        read_table(spark, data_dir, "retail_customers")
        .groupBy("customer_id", F.col("name").alias("customer_name"))
        .agg(F.count("*").alias("customer_rows"))
    )
    product_counts = (
        read_table(spark, data_dir, "retail_products")
        .groupBy("product_id", "product_name")
        .agg(F.count("*").alias("product_rows"))
    )
    orders = read_table(spark, data_dir, "retail_orders").select(
        "customer_id", "product_id", "quantity"
    )
    weighted_units = F.col("quantity") * F.col("customer_rows") * F.col("product_rows")
    return (
        join_dimensions(
            orders, {"product_id": product_counts, "customer_id": customer_counts}
        )
        .groupBy("customer_name", "product_name")
        .agg(F.sum(weighted_units).alias("total_quantity"))
    )


CUSTOMER_PRODUCT_UNITS_SQL = """
    SELECT name AS customer_name, product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM retail_orders JOIN retail_customers USING (customer_id) JOIN retail_products USING (product_id)
    GROUP BY ALL
"""


def _read_product_attribute(
    spark: SparkSession, data_dir: str, attribute: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "retail_products")
        .select("product_id", attribute)
        .distinct()
    )
