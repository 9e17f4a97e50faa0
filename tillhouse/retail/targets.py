"""Compare monthly sales against yearly targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_amount, money_sum, safe_divide
from tillhouse.operators.cleaning import drop_missing
from tillhouse.operators.joins import join_many_to_one

TARGET_KEY = ("product_id", "region", "year")


def aggregate_monthly_sales(orders: DataFrame) -> DataFrame:
    """Compute ``month_sales`` per product, region, year and month, skipping incomplete orders."""
    complete_df = drop_missing(
        orders, "any", ["product_id", "region", "order_date", "quantity", "price"]
    )
    return complete_df.groupBy(
        "product_id",
        "region",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
    ).agg(money_sum(line_amount()).alias("month_sales"))


def compare_sales_to_targets(orders: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute monthly sales as a share of the ``target_sales`` for the product, region and year.

    Months without a target are dropped. Multiple targets for one key raise ``DuplicateKeyError``.
    """
    joined_df = join_many_to_one(aggregate_monthly_sales(orders), targets, TARGET_KEY)
    return joined_df.select(
        *TARGET_KEY,
        "month",
        "month_sales",
        "target_sales",
        safe_divide("month_sales", "target_sales").alias("target_share"),
    )
