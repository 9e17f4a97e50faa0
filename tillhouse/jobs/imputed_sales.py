"""Export small sales, with missing amounts imputed using the mean."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_amount
from tillhouse.operators.cleaning import fill_with_mean
from tillhouse.operators.joins import spread_join
from tillhouse.operators.ordering import descending, sort_evenly
from tillhouse.runtime import run_concurrently, written
from tillhouse.sources.csv_files import FREE_TEXT_CSV
from tillhouse.sources.parquet_files import publish_all

# Maximum amount (inclusive) for a small sale.
AMOUNT_LIMIT = 1500

_ORDER_COLUMNS = ("order_id", "customer_id", "product_id", "region", "order_date")


def imputed_sales(
    orders: DataFrame, products: DataFrame, max_amount: float = AMOUNT_LIMIT
) -> DataFrame:
    """Impute missing amounts and return sales of known products up to ``max_amount``.

    The mean is computed over all orders, including those above ``max_amount``.
    """
    amounts = orders.select(*_ORDER_COLUMNS, line_amount().alias("sales_amount"))
    small_sales = fill_with_mean(amounts, "sales_amount").where(
        F.col("sales_amount") <= max_amount
    )
    enriched = spread_join(
        small_sales,
        products.select("product_id", "product_name", "category"),
        "product_id",
    )
    return enriched.select(
        *_ORDER_COLUMNS, "product_name", "category", "imputed", "sales_amount"
    )


def export_imputed_sales(
    orders: DataFrame,
    products: DataFrame,
    output: str,
    max_amount: float = AMOUNT_LIMIT,
) -> DataFrame:
    """Write sales to CSV in descending amount order, and publish totals by category and by region."""
    spark = orders.sparkSession
    sales = written(imputed_sales(orders, products, max_amount), "imputed-sales")
    totals = {
        f"sales_per_{group_col}": sales.groupBy(group_col).agg(
            F.sum("sales_amount").alias("sales_amount")
        )
        for group_col in ("category", "region")
    }
    sorted_sales = sort_evenly(sales, descending("sales_amount"))
    run_concurrently(
        spark,
        partial(FREE_TEXT_CSV.write, sorted_sales, f"{output}/sales"),
        partial(publish_all, spark, totals, f"{output}/reports"),
    )
    return sales
