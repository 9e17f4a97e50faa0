"""Load a star schema, enforcing primary and foreign key constraints and quarantining violations."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_id
from tillhouse.functions.numbers import line_amount
from tillhouse.operators.constraints import ACCEPTED, ForeignKey, with_constraint_status
from tillhouse.retail.star import build_calendar_between
from tillhouse.runtime import cached, run_concurrently, tidy_scratch
from tillhouse.sources.parquet_files import publish, publish_all


@tidy_scratch()
def load_star(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    output: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Write the three dimension tables and the fact table, with rejected rows under ``rejects``.

    Fact rows may reference only accepted dimension rows. Returns every order with its ``verdict``.
    """
    spark = orders.sparkSession
    (dim_customer, _), (dim_product, _), dim_date = run_concurrently(
        spark,
        lambda: _write_accepted_and_rejected(
            with_constraint_status(customers, "customer_id"), output, "dim_customer"
        ),
        lambda: _write_accepted_and_rejected(
            with_constraint_status(products, "product_id"), output, "dim_product"
        ),
        partial(
            publish,
            build_calendar_between(spark, first_day, last_day),
            f"{output}/dim_date",
        ),
    )
    fact_sales = orders.select(
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        date_id("order_date").alias("date_id"),
        F.col("quantity").alias("quantity_sold"),
        line_amount().alias("total_sales"),
    )
    foreign_keys = [
        ForeignKey("customer_id", dim_customer, "unknown_customer"),
        ForeignKey("product_id", dim_product, "unknown_product"),
        ForeignKey("date_id", dim_date, "unknown_date"),
    ]
    accepted_df, rejected_df = _write_accepted_and_rejected(
        with_constraint_status(fact_sales, "order_id", foreign_keys),
        output,
        "fact_sales",
    )
    return accepted_df.withColumn("verdict", F.lit(ACCEPTED)).unionByName(rejected_df)


def _write_accepted_and_rejected(
    validated_df: DataFrame, output: str, table_name: str
) -> list[DataFrame]:
    is_accepted = F.col("verdict") == ACCEPTED
    with cached(validated_df) as cached_df:
        tables = {
            table_name: cached_df.where(is_accepted).drop("verdict"),
            f"rejects/{table_name}": cached_df.where(~is_accepted),
        }
        return list(publish_all(validated_df.sparkSession, tables, output).values())
