"""Transformations for JSON orders. Inputs have a ``doc_id`` and a parsed ``document`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_values import (
    extract_date,
    decimal_at,
    extract_array,
    extract_fields,
    integer_at,
    extract_strict_string,
    extract_text,
)
from tillhouse.operators.cleaning import compute_once
from tillhouse.operators.documents import explode_with_position

ITEM_SCHEMA = "product_name string, price decimal(10,2), quantity int"


def _order_fields() -> list[Column]:
    return [
        integer_at("document", "$.order_id").alias("order_id"),
        extract_date("document", "$.order_date").alias("order_date"),
        decimal_at("document", "$.total_amount").alias("total_amount"),
        extract_text("document", "$.payment_method").alias("payment_method"),
        integer_at("document", "$.customer.id").alias("customer_id"),
        extract_text("document", "$.customer.name").alias("customer_name"),
        extract_text("document", "$.customer.email").alias("customer_email"),
    ]


def summarize_orders(documents: DataFrame) -> DataFrame:
    """Flatten each document into one typed row covering the order, its customer and its first two items."""
    return documents.select(
        "doc_id",
        F.isnotnull("document").alias("is_valid"),
        *_order_fields(),
        F.array_size(extract_array("document", "$.items")).alias("item_count"),
        extract_text("document", "$.items[0].product_name").alias("first_product"),
        decimal_at("document", "$.items[0].price").alias("first_price"),
        extract_text("document", "$.items[1].product_name").alias("second_product"),
    )


def order_lines(documents: DataFrame) -> DataFrame:
    """Explode orders into one typed row per line item, repeating the order-level fields."""
    orders = documents.select(
        "doc_id", *_order_fields(), extract_array("document", "$.items").alias("items")
    )
    return explode_with_position(orders, "items", "item_no", "item").select(
        "doc_id",
        "item_no",
        "order_id",
        "customer_name",
        "customer_email",
        *extract_fields("item", ITEM_SCHEMA),
        "order_date",
        "total_amount",
        "payment_method",
    )


def extract_baskets(documents: DataFrame) -> DataFrame:
    """Extract each document's product names, in item order, as ``basket``. Empty baskets are dropped."""
    items = extract_array("document", "$.items")
    product_names = F.array_compact(
        F.transform(items, lambda item: extract_strict_string(item, "$.product_name"))
    )
    baskets = compute_once(documents, "basket", product_names).select(
        "doc_id", "basket"
    )
    return baskets.where(F.array_size("basket") > 0)
