"""Order-level queries: lookups, pricing, time features and payment matching."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_match
from tillhouse.functions.dates import (
    combine_date_time,
    date_from_parts,
    format_display_timestamp,
    format_timestamp,
    time_from_parts,
    timestamp_ntz_literal,
    whole_hours_between,
)
from tillhouse.functions.numbers import (
    MONEY_TYPE,
    apply_rate,
    floor_divide,
    floor_mod,
    line_amount,
)
from tillhouse.functions.parsing import parse_time
from tillhouse.functions.text import full_match
from tillhouse.operators.joins import spread_join
from tillhouse.operators.profiling import value_counts
from tillhouse.plans.sql_parts import ORDERS_SQL, strict_date, strict_timestamp
from tillhouse.sources.dataset import AS_OF, read_table

# Fraction of the amount left after the discount, tax rate, and exclusive lower bound of each value band.
DISCOUNT_MULTIPLIER = Decimal("0.9")
TAX_RATE = Decimal("0.18")
VALUE_BANDS = {"Premium": 50_000, "Standard": 10_000}

AMOUNT_TOLERANCE = 0.005

# Matches the order timestamp formats used in the source exports.
TIMESTAMP_PATTERN = r"(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})[ T]\d\d:\d\d(?::\d\d)?"


def order_filter_lookup(
    spark: SparkSession,
    data_dir: str,
    customer_id: int | None = None,
    closed_statuses: Sequence[str] = ("completed", "cancelled"),
    pending_statuses: Sequence[str] = ("pending", "on_hold"),
) -> DataFrame:
    """Return a customer's open orders that have a high price, a high quantity or a pending status.

    Defaults to the customer with the most orders. The ID and status lists are passed to the
    query plan as literals, never interpolated into SQL.
    """
    orders = read_table(spark, data_dir, "retail_orders")
    if customer_id is None:
        top_customer = value_counts(orders, "customer_id").head()
        customer_id = None if top_customer is None else top_customer.customer_id
    status = F.col("status")
    is_open = status.isNotNull() & ~status.isin(list(closed_statuses))
    meets_criteria = (
        (F.col("price") > 100)
        | (F.col("quantity") >= 3)
        | status.isin(list(pending_statuses))
    )
    return orders.where(
        (F.col("customer_id") == customer_id) & is_open & meets_criteria
    ).select("order_id", "customer_id", "order_date", "quantity", "price", "status")


ORDER_FILTER_LOOKUP_SQL = """
    SELECT order_id, customer_id, order_date, quantity, price, status FROM retail_orders
    WHERE customer_id = (SELECT customer_id FROM retail_orders WHERE customer_id IS NOT NULL
                         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
      AND status NOT IN ('completed', 'cancelled')
      AND (price > 100 OR quantity >= 3 OR status IN ('pending', 'on_hold'))
"""


def order_pricing_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's discounted amount, tax, value band and quantity in dozens."""
    amount = F.col("order_amount")
    quantity = F.col("quantity")
    bands = [(amount > threshold, band) for band, threshold in VALUE_BANDS.items()]
    orders = read_table(spark, data_dir, "retail_orders").withColumn(
        "order_amount", line_amount()
    )
    return orders.select(
        "order_id",
        amount,
        apply_rate(amount, DISCOUNT_MULTIPLIER).alias("discounted_amount"),
        apply_rate(amount, TAX_RATE).alias("tax"),
        first_match(bands, "Basic").alias("order_type"),
        F.abs(amount).alias("absolute_amount"),
        F.floor(amount).cast("bigint").alias("whole_amount"),
        F.when(amount < 0, F.lit(0).cast(MONEY_TYPE))
        .otherwise(amount)
        .alias("payable"),
        floor_divide(quantity, 12).cast("int").alias("dozens"),
        floor_mod(quantity, 12).alias("loose"),
        (quantity.cast("bigint") * quantity).alias("quantity_squared"),
    )


def _half_even_sql(percent: int) -> str:
    scaled = f"CAST(abs(amount) * 100 AS HUGEINT) * {percent}"
    cents = f"sign(amount) * (({scaled} + 49 + {scaled} // 100 % 2) // 100)"
    return f"CAST(CAST({cents} AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(38, 2))"


ORDER_PRICING_BANDS_SQL = f"""
    SELECT order_id, amount AS order_amount, {_half_even_sql(90)} AS discounted_amount,
           {_half_even_sql(18)} AS tax,
           CASE WHEN amount > 50000 THEN 'Premium' WHEN amount > 10000 THEN 'Standard'
                ELSE 'Basic' END AS order_type,
           abs(amount) AS absolute_amount, CAST(floor(amount) AS BIGINT) AS whole_amount,
           CASE WHEN amount < 0 THEN 0 ELSE amount END AS payable,
           CAST(floor(quantity / 12) AS INTEGER) AS dozens,
           CAST(quantity - 12 * floor(quantity / 12) AS INTEGER) AS loose,
           CAST(quantity AS BIGINT) * quantity AS quantity_squared
    FROM {ORDERS_SQL}
"""


def order_time_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Derive calendar fields, period starts, display text and age in hours from each order's timestamp."""
    ordered_at = F.col("ordered_at")
    orders = read_table(spark, data_dir, "retail_orders")
    return orders.withColumn("ordered_at", parse_time("order_timestamp")).select(
        "order_id",
        ordered_at,
        F.year(ordered_at).alias("year"),
        F.quarter(ordered_at).alias("quarter"),
        F.month(ordered_at).alias("month"),
        F.dayofmonth(ordered_at).alias("day"),
        F.trunc(ordered_at, "month").alias("month_start"),
        F.trunc(ordered_at, "year").alias("year_start"),
        format_display_timestamp(ordered_at).alias("display_text"),
        (ordered_at - F.lit(timedelta(days=7))).alias("week_before"),
        whole_hours_between(ordered_at, timestamp_ntz_literal(as_of)).alias(
            "age_hours"
        ),
    )


ORDER_TIME_FEATURES_SQL = f"""
    SELECT order_id, t AS ordered_at, CAST(year(t) AS INTEGER) AS year,
           CAST(quarter(t) AS INTEGER) AS quarter, CAST(month(t) AS INTEGER) AS month,
           CAST(day(t) AS INTEGER) AS day, CAST(date_trunc('month', t) AS DATE) AS month_start,
           CAST(date_trunc('year', t) AS DATE) AS year_start,
           strftime(t, '%d/%m/%Y %H:%M') AS display_text, t - INTERVAL 7 DAY AS week_before,
           date_sub('hour', t, TIMESTAMP '2026-01-01') AS age_hours
    FROM (SELECT order_id, {strict_timestamp("order_timestamp")} AS t FROM retail_orders)
"""


def order_times_from_parts(
    spark: SparkSession,
    data_dir: str,
    day_format: str = "yyyyMMdd",
    file_format: str = "yyyy_MM_dd_HH_mm_ss",
) -> DataFrame:
    """Rebuild each order's date and time from its timestamp components and format day and file stamps."""
    timestamp_str = F.col("shaped")

    def extract_int(start: int, length: int = 2) -> Column:
        return timestamp_str.substr(start, length).try_cast("int")

    day_first = date_from_parts(extract_int(7, 4), extract_int(4), extract_int(1))
    year_first = date_from_parts(extract_int(1, 4), extract_int(6), extract_int(9))
    matched_str = F.when(
        full_match("order_timestamp", TIMESTAMP_PATTERN), F.col("order_timestamp")
    )
    parsed = (
        read_table(spark, data_dir, "retail_orders")
        .withColumn("shaped", matched_str)
        .select(
            "order_id",
            "order_timestamp",
            F.when(timestamp_str.contains("/"), day_first)
            .otherwise(year_first)
            .alias("built_date"),
            time_from_parts(
                extract_int(12), extract_int(15), F.coalesce(extract_int(18), F.lit(0))
            ).alias("built_time"),
        )
    )
    return parsed.withColumn(
        "built_at", combine_date_time("built_date", "built_time")
    ).withColumns(
        {
            "day_stamp": format_timestamp("built_date", day_format),
            "file_stamp": format_timestamp("built_at", file_format),
        }
    )


ORDER_TIMES_FROM_PARTS_SQL = rf"""
    SELECT order_id, order_timestamp, {strict_date("day")} AS built_date,
           CASE WHEN regexp_full_match(clock, '([01].|2[0-3]):[0-5].:[0-5].') THEN clock END AS built_time,
           built_date + CAST(built_time AS TIME) AS built_at, strftime(built_date, '%Y%m%d') AS day_stamp,
           strftime(built_at, '%Y_%m_%d_%H_%M_%S') AS file_stamp
    FROM (SELECT *, CASE WHEN regexp_full_match(order_timestamp, '{TIMESTAMP_PATTERN}')
                         THEN order_timestamp END AS shaped,
                 regexp_replace(shaped[:10], '(..)/(..)/(....)', '\3-\2-\1') AS day,
                 (shaped || ':00')[12:19] AS clock
          FROM retail_orders)
"""


def order_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join payments to their orders and flag whether the amounts and customers match."""
    orders = read_table(spark, data_dir, "retail_orders").select(
        "order_id", F.col("customer_id").alias("buyer"), "quantity", "price"
    )
    payments = read_table(spark, data_dir, "payment_txns").select(
        "order_id", "txn_id", "payment", "amount", F.col("customer_id").alias("payer")
    )
    difference = F.abs(F.col("amount") - line_amount().cast("double"))
    return spread_join(orders, payments, "order_id").select(
        "order_id",
        "txn_id",
        "payment",
        line_amount().alias("order_amount"),
        F.coalesce(difference < AMOUNT_TOLERANCE, F.lit(False)).alias("amounts_agree"),
        F.coalesce(F.col("buyer") == F.col("payer"), F.lit(False)).alias(
            "same_customer"
        ),
    )


ORDER_PAYMENT_MATCHING_SQL = f"""
    SELECT order_id, txn_id, payment, o.amount AS order_amount,
           coalesce(abs(t.amount - CAST(o.amount AS DOUBLE)) < 0.005, false) AS amounts_agree,
           coalesce(o.customer_id = t.customer_id, false) AS same_customer
    FROM {ORDERS_SQL} o JOIN payment_txns t USING (order_id)
"""
