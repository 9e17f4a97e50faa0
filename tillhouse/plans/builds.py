"""Tables built by batch jobs from orders, customers and products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.constrained_star import load_star
from tillhouse.jobs.imputed_sales import export_imputed_sales
from tillhouse.jobs.sales_mart import build_sales_mart
from tillhouse.plans.sql_parts import AMOUNT_SQL, ORDERS_SQL
from tillhouse.retail import star
from tillhouse.runtime import new_scratch_folder
from tillhouse.sources.dataset import read_sales_tables, read_table

BUSINESS_DAYS = (date(2024, 1, 1), date(2025, 12, 31))


def sales_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalised sales mart and write it along with its standard reports."""
    return build_sales_mart(
        *read_sales_tables(spark, data_dir), new_scratch_folder(spark, "sales-mart")
    )


SALES_MART_BUILD_SQL = f"""
    SELECT order_id, order_date, customer_id, product_id, quantity, o.price, revenue,
           name AS customer_name, c.region, product_name, category
    FROM (SELECT *, {AMOUNT_SQL} AS revenue
          FROM (SELECT * REPLACE (coalesce(quantity, 1) AS quantity) FROM retail_orders)) o
    LEFT JOIN retail_customers c USING (customer_id) LEFT JOIN retail_products USING (product_id)
"""


def sales_impute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts with the mean and return sales of at most 1500 with their category."""
    orders, _, products = read_sales_tables(spark, data_dir)
    return export_imputed_sales(
        orders, products, new_scratch_folder(spark, "imputed-sales")
    )


SALES_IMPUTE_SUMMARY_SQL = f"""
    SELECT order_id, customer_id, product_id, region, order_date, product_name, category,
           amount IS NULL AS imputed,
           coalesce(CAST(amount AS DOUBLE),
                    (SELECT CAST(sum(amount) AS DOUBLE) / count(amount) FROM {ORDERS_SQL}))
               AS sales_amount
    FROM {ORDERS_SQL} JOIN retail_products USING (product_id)
    WHERE sales_amount <= 1500
"""


def star_constrained_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return each order with its primary and foreign key validation result."""
    return load_star(
        *read_sales_tables(spark, data_dir),
        new_scratch_folder(spark, "star"),
        *BUSINESS_DAYS,
    )


STAR_CONSTRAINED_LOAD_SQL = f"""
    SELECT order_id, order_date, customer_id, product_id,
           CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_id, quantity AS quantity_sold,
           amount AS total_sales,
           CASE WHEN order_id IS NULL THEN 'null_key'
                WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'duplicate_key'
                WHEN customer_id IS NOT NULL AND 1 <> (
                    SELECT count(*) FROM retail_customers WHERE customer_id = o.customer_id
                ) THEN 'unknown_customer'
                WHEN product_id IS NOT NULL AND 1 <> (
                    SELECT count(*) FROM retail_products WHERE product_id = o.product_id
                ) THEN 'unknown_product'
                WHEN year(order_date) NOT IN (2024, 2025) THEN 'unknown_date'
                ELSE 'accepted' END AS verdict
    FROM {ORDERS_SQL} o
"""


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from distinct customer IDs, names and home regions."""
    return star.build_customer_dimension(
        read_table(spark, data_dir, "retail_customers")
    )


CUSTOMER_DIMENSION_SQL = (
    "SELECT DISTINCT customer_id, name, region FROM retail_customers"
)
