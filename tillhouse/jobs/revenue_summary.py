"""A materialized summary of revenue per product, kept in sync with its sales fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money_sum
from tillhouse.retail.star import FACT_ORDER_COLUMNS, build_sales_fact
from tillhouse.sources.stored_tables import StoredTable

FACT_SCHEMA = (
    "order_id bigint, order_date date, customer_id bigint, product_id bigint, quantity int,"
    " status string, price decimal(10,2), total_amount decimal(38,2)"
)
SUMMARY_SCHEMA = "product_id bigint, revenue decimal(38,2), fact_rows bigint"


class RevenueSummary:
    """Fact and summary tables under ``path``. Each change refreshes ``view`` and returns the summary."""

    def __init__(
        self, spark: SparkSession, path: str, view: str = "product_revenue"
    ) -> None:
        self._view = view
        self.facts = StoredTable(spark, f"{path}/facts", FACT_SCHEMA)
        self.summary = StoredTable(spark, f"{path}/summary", SUMMARY_SCHEMA)

    def append(self, orders: DataFrame, products: DataFrame, batch: str) -> DataFrame:
        """Append fact rows for a named batch of orders, unless the batch was already loaded.

        The summary is updated incrementally: only new fact rows are read and added to the stored totals.
        """
        if batch not in self.summary.labels():
            facts = build_sales_fact(
                orders.select(*FACT_ORDER_COLUMNS, "status"), products
            )
            new_rows = _to_summary_rows(self.facts.append(facts, batch))
            self.summary.replace(
                _aggregate_by_product(self.summary.read().unionByName(new_rows)), batch
            )
        return self._exposed()

    def delete(self, where: Column) -> DataFrame:
        """Delete the fact rows matching ``where`` and recompute the summary."""
        # A delete rewrites the facts without their batch labels, so complete any interrupted append first.
        for batch in sorted(self.facts.labels() - self.summary.labels()):
            self.summary.replace(
                _aggregate_by_product(_to_summary_rows(self.facts.read())), batch
            )
        self.summary.replace(
            _aggregate_by_product(_to_summary_rows(self.facts.delete(where)))
        )
        return self._exposed()

    def _exposed(self) -> DataFrame:
        summary = self.summary.read()
        summary.createOrReplaceTempView(self._view)
        return summary


def _to_summary_rows(facts: DataFrame) -> DataFrame:
    return facts.select(
        "product_id",
        F.col("total_amount").alias("revenue"),
        F.lit(1).alias("fact_rows"),
    )


def _aggregate_by_product(df: DataFrame) -> DataFrame:
    return df.groupBy("product_id").agg(
        money_sum("revenue").alias("revenue"), F.sum("fact_rows").alias("fact_rows")
    )
