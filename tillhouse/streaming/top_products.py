"""Maintain a table of the best-selling products from a stream of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.retail import star
from tillhouse.runtime import tidy_scratch, written
from tillhouse.sources.stored_tables import StoredTable
from tillhouse.streaming.runner import run_stream

RANKING_SCHEMA = "position int, product_name string, revenue decimal(38,2)"


class LiveTopProducts:
    """Overwrites ``ranking`` after every micro-batch.

    The streaming state holds one running total of units per product id, regardless of order volume.
    Prices and names are joined to those totals, not to individual orders.
    """

    def __init__(self, spark: SparkSession, output: str, count: int = 5) -> None:
        self._output = output
        self._count = count
        self.ranking = StoredTable(spark, f"{output}/ranking", RANKING_SCHEMA)

    def run(
        self, orders: DataFrame, products: DataFrame, every: str | None = None
    ) -> None:
        """Rank products from an order stream and a static catalogue, resuming from the checkpointed totals."""

        @tidy_scratch()
        def refresh_ranking(units_by_product: DataFrame, _batch_id: int) -> None:
            # Materialize the batch so all of its state is committed; a join might not consume it fully.
            revenue = star.compute_revenue_by_product(
                written(units_by_product, "product-units"), products
            )
            top_products = star.get_top_product_names(
                revenue, star.build_product_dimension(products), self._count
            )
            self.ranking.drop_own_superseded()
            self.ranking.replace(top_products)

        writer = star.sum_units_by_product(orders).writeStream.outputMode("complete")
        run_stream(writer.foreachBatch(refresh_ranking), self._output, every)
