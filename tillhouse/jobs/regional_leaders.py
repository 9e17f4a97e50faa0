"""Report regions ranked by revenue, their top customers, and each customer's largest orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_amount, money_sum
from tillhouse.operators.ordering import ascending, descending, with_position
from tillhouse.operators.windows import top_per_group
from tillhouse.runtime import materialize_for_stats, tidy_scratch, written
from tillhouse.sources.parquet_files import publish_all


def largest_orders(orders: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` largest orders per customer, breaking ties by order ID."""
    amounts = orders.where(F.isnotnull("customer_id")).select(
        "customer_id", "order_id", line_amount().alias("amount")
    )
    sort_keys = [*descending("amount"), *ascending("order_id")]
    return top_per_group(amounts, ["customer_id"], sort_keys, count)


@tidy_scratch()
def report_regional_leaders(
    orders: DataFrame, customers: DataFrame, output: str, count: int = 3
) -> dict[str, DataFrame]:
    """Write and return the top-``count`` reports: ``leaders``, ``top_regions`` and ``largest_orders``."""
    totals = written(
        orders.groupBy("region", "customer_id").agg(
            money_sum(line_amount()).alias("total_amount")
        ),
        "customer-totals",
    )
    revenue = totals.groupBy("region").agg(
        money_sum("total_amount").alias("region_revenue")
    )
    regions = with_position(
        revenue, [*descending("region_revenue"), *ascending("region")]
    ).select(*revenue.columns, F.col("position").cast("int").alias("region_position"))
    top_customers = top_per_group(
        totals.where(F.isnotnull("customer_id")),
        ["region"],
        [*descending("total_amount"), *ascending("customer_id")],
        count,
        "customer_position",
    )
    top_customers = materialize_for_stats(top_customers, "best-customers")
    matched_customers = customers.join(top_customers, "customer_id", "left_semi")
    customer_names = matched_customers.groupBy("customer_id").agg(
        F.min("name").alias("customer_name")
    )
    leaders = (
        top_customers.join(customer_names, "customer_id", "left")
        .join(
            regions.withColumnRenamed("region", "_region"),
            F.col("region").eqNullSafe(F.col("_region")),
        )
        .select(
            "region",
            "customer_position",
            "customer_id",
            "customer_name",
            "total_amount",
            "region_revenue",
            "region_position",
        )
    )
    reports = {
        "leaders": leaders,
        "top_regions": regions.where(F.col("region_position") <= count),
        "largest_orders": largest_orders(orders, count),
    }
    return publish_all(orders.sparkSession, reports, output)
