"""Customer purchase reports. Orders are aggregated by customer before joining the customer table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import count_true, first_match
from tillhouse.functions.numbers import line_amount, money_sum
from tillhouse.operators.joins import spread_join, with_match_flag
from tillhouse.operators.sets import union_with_source
from tillhouse.plans.sql_parts import AMOUNT_SQL, ORDERS_SQL
from tillhouse.sources.dataset import read_table

# Spend thresholds for each tier: exclusive for PREMIUM, inclusive for GOLD.
PREMIUM_ABOVE = 500
GOLD_FROM = 300

COMPARED_YEARS = (2024, 2025)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count per customer, including unmatched IDs; null quantities count as 1."""
    revenue = line_amount(F.coalesce("quantity", F.lit(1)))
    totals = _aggregate_by_customer(
        spark,
        data_dir,
        total_revenue=money_sum(revenue),
        total_orders=F.count("order_id"),
    )
    customer_names = _read_customer_attributes(spark, data_dir, "name")
    joined_df = spread_join(
        totals, customer_names, "customer_id", "left", left_is_unique=True
    )
    return joined_df.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        "total_revenue",
        "total_orders",
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
    SELECT customer_id, name AS customer_name, sum({AMOUNT_SQL}) AS total_revenue,
           count(order_id) AS total_orders
    FROM (SELECT * REPLACE (coalesce(quantity, 1) AS quantity) FROM retail_orders)
    LEFT JOIN (SELECT DISTINCT customer_id, name FROM retail_customers) USING (customer_id)
    GROUP BY ALL
"""


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with more than one distinct order."""
    order_counts = _aggregate_by_customer(
        spark, data_dir, order_count=F.count_distinct("order_id")
    )
    return order_counts.where("customer_id IS NOT NULL AND order_count > 1")


REPEAT_CUSTOMERS_SQL = """
    SELECT customer_id, count(DISTINCT order_id) AS order_count FROM retail_orders
    WHERE customer_id IS NOT NULL GROUP BY ALL HAVING order_count > 1
"""


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes, last purchase date, order count and revenue of each customer with orders."""
    totals = _aggregate_by_customer(
        spark,
        data_dir,
        last_purchase_date=F.max("order_date"),
        order_count=F.count("order_id"),
        total_revenue=money_sum(line_amount()),
    )
    profiles = _read_customer_attributes(
        spark, data_dir, "name", "city", "region", "country", "signup_date"
    )
    return spread_join(profiles, totals, "customer_id", right_is_unique=True)


CUSTOMER_METRICS_SQL = f"""
    SELECT c.*, max(order_date) AS last_purchase_date, count(order_id) AS order_count,
           sum(amount) AS total_revenue
    FROM (SELECT DISTINCT customer_id, name, city, region, country, signup_date FROM retail_customers) c
    JOIN {ORDERS_SQL} USING (customer_id)
    GROUP BY ALL
"""


def customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers with orders as PREMIUM, GOLD or STANDARD by the sum of unit prices paid."""
    totals = _aggregate_by_customer(spark, data_dir, total_spent=money_sum("price"))
    total_spent = F.col("total_spent")
    tier_rules = [
        (total_spent > PREMIUM_ABOVE, "PREMIUM"),
        (total_spent >= GOLD_FROM, "GOLD"),
    ]
    joined_df = spread_join(
        _read_customer_attributes(spark, data_dir, "name"),
        totals,
        "customer_id",
        right_is_unique=True,
    )
    return joined_df.withColumns(
        {
            "customer_category": first_match(tier_rules, "STANDARD"),
            "big_spender": F.coalesce(total_spent >= PREMIUM_ABOVE, F.lit(False)),
        }
    )


CUSTOMER_TIERS_SQL = """
    SELECT *, CASE WHEN total_spent > 500 THEN 'PREMIUM'
                   WHEN total_spent BETWEEN 300 AND 500 THEN 'GOLD'
                   ELSE 'STANDARD' END AS customer_category,
           coalesce(total_spent >= 500, false) AS big_spender
    FROM (SELECT customer_id, name, sum(price) AS total_spent
          FROM (SELECT DISTINCT customer_id, name FROM retail_customers)
          JOIN retail_orders USING (customer_id) GROUP BY ALL)
"""


def customer_order_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each customer has orders, under both SQL ``EXISTS`` and ``NOT IN`` semantics.

    ``NOT IN`` makes Spark broadcast the entire subquery, so its three-valued logic is reproduced with
    a regular join and two flags: whether any order has a customer ID, and whether any has a null one.
    """
    order_customer_ids = (
        read_table(spark, data_dir, "retail_orders").select("customer_id").distinct()
    )
    customers = read_table(spark, data_dir, "retail_customers").select(
        "customer_id", "name"
    )
    id_flags = F.struct(
        (F.count("customer_id") > 0).alias("known"),
        (F.count_if(F.isnull("customer_id")) > 0).alias("anonymous"),
    )
    flagged_df = with_match_flag(
        customers, order_customer_ids, "customer_id", "has_orders"
    )
    not_in_non_null_ids = first_match(
        [(~F.col("any.known"), True), (F.isnull("customer_id"), None)],
        ~F.col("has_orders"),
    )
    not_in_all_ids = F.when(
        F.col("has_orders") | ~F.col("any.anonymous"), not_in_non_null_ids
    )
    return flagged_df.withColumn(
        "any", order_customer_ids.agg(id_flags).scalar()
    ).select(
        *flagged_df.columns,
        not_in_all_ids.alias("surely_absent"),
        not_in_non_null_ids.alias("absent_from_known"),
    )


CUSTOMER_ORDER_PRESENCE_SQL = """
    SELECT customer_id, name,
           EXISTS (FROM retail_orders o WHERE o.customer_id = c.customer_id) AS has_orders,
           customer_id NOT IN (SELECT customer_id FROM retail_orders) AS surely_absent,
           customer_id NOT IN (SELECT customer_id FROM retail_orders WHERE customer_id IS NOT NULL)
               AS absent_from_known
    FROM retail_customers c
"""


def aligned_yearly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's units for two years and their total, which is null if either is missing."""
    order_year = F.year("order_date")
    earlier_units, later_units = (
        F.sum(F.when(order_year == year, F.col("quantity"))) for year in COMPARED_YEARS
    )
    return (
        read_table(spark, data_dir, "retail_orders")
        .where(
            F.isnotnull("customer_id")
            & F.isnotnull("quantity")
            & order_year.isin(*COMPARED_YEARS)
        )
        .groupBy("customer_id")
        .agg(earlier_units, later_units, earlier_units + later_units)
        .toDF(
            "customer_id", *(f"units_{year}" for year in COMPARED_YEARS), "units_both"
        )
    )


ALIGNED_YEARLY_UNITS_SQL = """
    WITH yearly AS (
        SELECT customer_id, year(order_date) AS year, CAST(sum(quantity) AS BIGINT) AS units
        FROM retail_orders WHERE customer_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
    )
    SELECT customer_id, a.units AS units_2024, b.units AS units_2025, a.units + b.units AS units_both
    FROM (FROM yearly WHERE year = 2024) a
    FULL JOIN (FROM yearly WHERE year = 2025) b USING (customer_id)
"""


def customer_id_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and source tables per customer ID across the customer, order and payment tables."""
    table_names = ("retail_customers", "retail_orders", "payment_txns")
    ids_by_table = {
        name: read_table(spark, data_dir, name).select("customer_id")
        for name in table_names
    }
    table_count = count_true(
        [F.bool_or(F.col("origin") == name) for name in table_names]
    )
    return (
        union_with_source(ids_by_table, "origin")
        .groupBy("customer_id")
        .agg(F.count("*").alias("occurrences"), table_count.alias("table_count"))
    )


CUSTOMER_ID_UNION_SQL = """
    SELECT customer_id, count(*) AS occurrences, CAST(count(DISTINCT origin) AS INTEGER) AS table_count
    FROM (SELECT customer_id, 1 AS origin FROM retail_customers
          UNION ALL SELECT customer_id, 2 FROM retail_orders
          UNION ALL SELECT customer_id, 3 FROM payment_txns)
    GROUP BY ALL
"""


def _aggregate_by_customer(
    spark: SparkSession, data_dir: str, **measures: Column
) -> DataFrame:
    orders = read_table(spark, data_dir, "retail_orders")
    return orders.groupBy("customer_id").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )


def _read_customer_attributes(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "retail_customers")
        .select("customer_id", *attributes)
        .distinct()
    )
