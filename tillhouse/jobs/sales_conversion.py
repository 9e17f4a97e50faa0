"""Convert a sales export from CSV to Parquet using schema inference."""

from __future__ import annotations

import logging
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.numbers import money_sum
from tillhouse.operators.cleaning import normalize_names
from tillhouse.sources.csv_files import CsvFormat
from tillhouse.sources.parquet_files import publish

log = logging.getLogger(__name__)

_EXPORT_FORMAT = CsvFormat(empty_text_is_null=True)

# Prices are inferred as doubles and all-null columns as strings, so both need explicit casts.
_SALES_PER_PRODUCT_SQL = """
    SELECT product_id,
           count(*) AS order_rows,
           CAST(sum(amount) AS DECIMAL(38, 2)) AS total_sales,
           try_divide(CAST(sum(amount) AS DOUBLE), count(amount)) AS avg_sales
    FROM (SELECT CAST(product_id AS BIGINT) AS product_id,
                 CAST(quantity AS BIGINT) * CAST(price AS DECIMAL(15, 2)) AS amount
          FROM IDENTIFIER(:view))
    GROUP BY product_id
"""


class ConversionResult(NamedTuple):
    """The stored sales, the per-product report and the total revenue."""

    sales: DataFrame
    per_product: DataFrame
    total_revenue: Decimal | None


def convert_sales(
    spark: SparkSession, export: str, output: str, view: str = "sales"
) -> ConversionResult:
    """Convert a sales export from CSV to Parquet, inferring its schema.

    Existing output is overwritten, and the stored rows are registered as the temp view ``view``.
    """
    sales = publish(normalize_names(_EXPORT_FORMAT.read(spark, export)), output)
    sales.createOrReplaceTempView(view)
    per_product = spark.sql(_SALES_PER_PRODUCT_SQL, args={"view": view})
    (revenue,) = per_product.agg(money_sum("total_sales")).first()
    log.info("converted sales are worth %s", revenue)
    return ConversionResult(sales, per_product, revenue)
