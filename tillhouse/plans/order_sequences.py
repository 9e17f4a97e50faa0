"""Order sequence queries: running totals, lag/lead, rankings and gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_amount, safe_divide
from tillhouse.jobs.regional_leaders import largest_orders
from tillhouse.operators.ordering import ascending, fill_gaps, with_ranks
from tillhouse.operators.windows import with_neighbours, with_running_total
from tillhouse.plans.sql_parts import ORDERS_SQL
from tillhouse.sources.dataset import read_table


def customer_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer's running total by date, overall total and average amount."""
    orders = _read_order_amounts(
        spark, data_dir, "order_id", "customer_id", "order_date"
    )
    return with_running_total(orders, "customer_id", "order_date", "amount").select(
        *orders.columns,
        "running_total",
        F.col("key_total").alias("customer_total"),
        safe_divide("key_total", "key_count").alias("customer_avg"),
    )


CUSTOMER_RUNNING_TOTALS_SQL = f"""
    SELECT order_id, customer_id, order_date, amount,
           sum(amount) OVER (PARTITION BY customer_id ORDER BY order_date) AS running_total,
           sum(amount) OVER buyer AS customer_total,
           CAST(sum(amount) OVER buyer AS DOUBLE) / count(amount) OVER buyer AS customer_avg
    FROM {ORDERS_SQL} WINDOW buyer AS (PARTITION BY customer_id)
"""


def customer_order_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer's previous and next amounts and a three-row moving sum."""
    orders = _read_order_amounts(
        spark, data_dir, "customer_id", "order_id", "order_date"
    )
    sequenced = with_neighbours(
        orders, "customer_id", ascending("order_date", "order_id", "amount"), "amount"
    )
    prev_amount, amount, next_amount = (
        F.zeroifnull(name) for name in ("previous", "amount", "next")
    )
    has_amount = F.coalesce("previous", "amount", "next").isNotNull()
    return sequenced.select(
        "customer_id",
        F.col("position").alias("order_no"),
        "order_id",
        "order_date",
        "amount",
        F.col("previous").alias("prev_amount"),
        F.col("next").alias("next_amount"),
        F.when(has_amount, prev_amount + amount + next_amount).alias("moving_sum"),
    )


CUSTOMER_ORDER_NEIGHBOURS_SQL = f"""
    SELECT customer_id, order_no, order_id, order_date, amount,
           lag(amount) OVER history AS prev_amount, lead(amount) OVER history AS next_amount,
           sum(amount) OVER (history ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS moving_sum
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id, amount)
                        AS order_no
          FROM {ORDERS_SQL})
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_no)
"""


def order_amount_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders by amount, both globally and within each region."""
    orders = _read_order_amounts(spark, data_dir, "order_id", "region")
    scopes = {"overall": [], "region": ["region"]}
    ranked = with_ranks(orders, "amount", scopes, ascending("order_id", "region"))
    return ranked.select("overall_position", *ranked.drop("overall_position").columns)


ORDER_AMOUNT_RANKS_SQL = f"""
    SELECT overall_position, order_id, region, amount,
           rank() OVER overall AS overall_rank, dense_rank() OVER overall AS overall_dense_rank,
           row_number() OVER (PARTITION BY region ORDER BY overall_position) AS region_position,
           rank() OVER regional AS region_rank, dense_rank() OVER regional AS region_dense_rank
    FROM (SELECT *, row_number() OVER (ORDER BY amount DESC, order_id, region) AS overall_position
          FROM {ORDERS_SQL})
    WINDOW overall AS (ORDER BY amount DESC), regional AS (PARTITION BY region ORDER BY amount DESC)
"""


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order and the largest order for each customer.

    Both use ``max`` over a struct, where null fields sort lowest, so no window is needed.
    """
    top_orders = (
        _read_order_amounts(spark, data_dir, "customer_id", "order_id", "order_date")
        .where(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.max(F.struct("order_date", "order_id", "amount")).alias("latest"),
            F.max(F.struct("amount", "order_date", "order_id")).alias("largest"),
        )
    )
    field_suffixes = {"order_id": "order_id", "order_date": "date", "amount": "amount"}
    return top_orders.select(
        "customer_id",
        *(
            F.col(struct_name)[field].alias(f"{struct_name}_{suffix}")
            for struct_name in ("latest", "largest")
            for field, suffix in field_suffixes.items()
        ),
    )


LATEST_ORDER_PER_CUSTOMER_SQL = f"""
    SELECT * FROM (
        SELECT customer_id, order_id AS latest_order_id, order_date AS latest_date,
               amount AS latest_amount
        FROM {ORDERS_SQL} QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC, amount DESC) = 1
    ) JOIN (
        SELECT customer_id, order_id AS largest_order_id, order_date AS largest_date,
               amount AS largest_amount
        FROM {ORDERS_SQL} QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY amount DESC, order_date DESC, order_id DESC) = 1
    ) USING (customer_id)
"""


def largest_orders_per_customer(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` largest orders by amount for each customer."""
    return largest_orders(read_table(spark, data_dir, "retail_orders"), top_n)


LARGEST_ORDERS_PER_CUSTOMER_SQL = f"""
    SELECT customer_id, order_id, amount,
           CAST(row_number() OVER (PARTITION BY customer_id ORDER BY amount DESC, order_id) AS INTEGER)
               AS position
    FROM {ORDERS_SQL} WHERE customer_id IS NOT NULL QUALIFY position <= 3
"""


def order_date_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill and backward-fill null order dates, ordering by order ID."""
    sort_columns = ("order_id", "order_date", "source_file")
    orders = read_table(spark, data_dir, "retail_orders").select(
        "order_id", "source_file", "order_date"
    )
    return fill_gaps(
        orders, "order_date", ascending(*sort_columns), "date_forward", "date_backward"
    )


ORDER_DATE_GAP_FILL_SQL = """
    SELECT order_id, source_file, order_date,
           last_value(order_date IGNORE NULLS) OVER (by_id ROWS UNBOUNDED PRECEDING) AS date_forward,
           first_value(order_date IGNORE NULLS) OVER (
               by_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS date_backward
    FROM retail_orders WINDOW by_id AS (ORDER BY order_id, order_date, source_file)
"""


def _read_order_amounts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_orders").select(
        *columns, line_amount().alias("amount")
    )
