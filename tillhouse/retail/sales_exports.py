"""Parse and clean the sales exports that upstream systems deliver to the landing folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide, round_to_cents
from tillhouse.functions.parsing import parse_date, parse_id, parse_matching
from tillhouse.operators.cleaning import compute_once, drop_missing
from tillhouse.operators.headers import align_by_header


def _parse_number(text: str) -> Column:
    return parse_matching(text, r"-?[0-9]{1,10}(?:\.[0-9]{1,4})?", "decimal(14,4)")


_FIELD_PARSERS = {
    "order_id": parse_id,
    "customer_id": parse_id,
    "product_id": parse_id,
    "order_date": parse_date,
    "quantity": _parse_number,
    "product_name": F.col,
    "category": F.col,
    "price": _parse_number,
    "total_amount": _parse_number,
}


def parse_sales(lines: DataFrame) -> DataFrame:
    """Parse lines into ``file_name`` and the nine sales fields. Unparseable values become null."""
    record = F.struct(
        *(parser(name).alias(name) for name, parser in _FIELD_PARSERS.items())
    )
    raw_df = align_by_header(lines, list(_FIELD_PARSERS))
    return compute_once(raw_df, "record", record).select("file_name", "record.*")


def clean_sales(sales: DataFrame, across_files: bool = False) -> DataFrame:
    """Drop records missing a date, quantity, price or total, and add revenue and calendar columns.

    Product names and categories are uppercased before deduplication. Records are deduplicated
    within each file, or across all files if ``across_files`` is set.
    """
    complete_df = drop_missing(
        sales, "any", ["order_date", "quantity", "price", "total_amount"]
    )
    normalized_df = complete_df.withColumns(
        {name: F.upper(name) for name in ("product_name", "category")}
    )
    deduplicated_df = (
        normalized_df.drop("file_name") if across_files else normalized_df
    ).distinct()
    return deduplicated_df.select(
        *_FIELD_PARSERS,
        round_to_cents(F.col("quantity") * F.col("price")).alias("revenue"),
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.quarter("order_date").alias("quarter"),
    )


def derive_sales_quantity(sales: DataFrame) -> DataFrame:
    """Drop undated records, deduplicate across files and derive ``quantity`` from total and price."""
    dated_df = drop_missing(sales, "any", ["order_date"]).drop("file_name", "quantity")
    return (
        dated_df.withColumn("category", F.upper("category"))
        .distinct()
        .withColumns(
            {
                "year": F.year("order_date"),
                "month": F.month("order_date"),
                "quantity": safe_divide("total_amount", "price"),
            }
        )
    )
