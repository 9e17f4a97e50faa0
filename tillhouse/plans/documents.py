"""Typed views of JSON order documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.arrays import count_occurrences, first_index, remove_first
from tillhouse.jobs.json_loads import load_order_documents
from tillhouse.operators.documents import with_parsed_json
from tillhouse.plans.sql_parts import (
    json_integer,
    json_money,
    json_text,
    strict_date,
    strict_json,
)
from tillhouse.retail.order_documents import extract_baskets, summarize_orders
from tillhouse.runtime import repartition_small_input, new_scratch_folder
from tillhouse.sources.dataset import read_table

_DOCUMENTS_SQL = f"""(
    SELECT doc_id, d, d IS NOT NULL AS is_valid, {json_integer("d", "$.order_id")} AS order_id,
           {strict_date(json_text("d", "$.order_date"))} AS order_date,
           {json_money("d", "$.total_amount")} AS total_amount,
           {json_text("d", "$.payment_method")} AS payment_method,
           {json_integer("d", "$.customer.id")} AS customer_id,
           {json_text("d", "$.customer.name")} AS customer_name,
           {json_text("d", "$.customer.email")} AS customer_email,
           CASE WHEN json_type(d, '$.items') = 'ARRAY' THEN json_extract(d, '$.items[*]') END AS items
    FROM (SELECT doc_id, {strict_json("body", "OBJECT")} AS d FROM order_documents)
)"""


def order_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order document into a typed row; invalid documents retain only their ID."""
    return summarize_orders(
        with_parsed_json(_read_order_documents(spark, data_dir), "body")
    )


ORDER_DOCUMENT_FIELDS_SQL = f"""
    SELECT * EXCLUDE (d, items), CAST(len(items) AS INTEGER) AS item_count,
           {json_text("items[1]", "$.product_name")} AS first_product,
           {json_money("items[1]", "$.price")} AS first_price,
           {json_text("items[2]", "$.product_name")} AS second_product
    FROM {_DOCUMENTS_SQL}
"""


def order_documents_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order documents and return the flattened order-line table."""
    raw_documents = _read_order_documents(spark, data_dir)
    return load_order_documents(
        raw_documents, new_scratch_folder(spark, "order-documents")
    )


ORDER_DOCUMENTS_FLATTEN_SQL = f"""
    SELECT doc_id, CAST(item_no AS INTEGER) AS item_no, order_id, customer_name, customer_email,
           {json_text("item", "$.product_name")} AS product_name,
           {json_money("item", "$.price")} AS price,
           {json_integer("item", "$.quantity", "INTEGER")} AS quantity,
           order_date, total_amount, payment_method
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
          FROM {_DOCUMENTS_SQL})
"""


def basket_list_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, reorder and edit each document's array of product names for gift packing."""
    documents = with_parsed_json(_read_order_documents(spark, data_dir), "body")
    basket = F.col("basket")
    last_product = F.element_at(basket, -1)
    array_exprs = {
        "first_three": F.slice(basket, 1, 3),
        "reversed": F.reverse(basket),
        "edited": F.concat(
            F.lit(["Box"]),
            remove_first(basket, last_product),
            F.lit(["Card", "Receipt"]),
        ),
        "name_set": F.sort_array(
            F.array_remove(F.array_union(basket, F.lit(["Box", "Card"])), last_product)
        ),
    }
    return extract_baskets(documents).select(
        "doc_id",
        F.size(basket).alias("basket_size"),
        last_product.alias("last_product"),
        count_occurrences(basket, last_product).alias("last_count"),
        first_index(basket, last_product).alias("last_first_index"),
        *(F.array_join(expr, "|").alias(name) for name, expr in array_exprs.items()),
    )


BASKET_LIST_EDITS_SQL = f"""
    SELECT doc_id, CAST(len(b) AS INTEGER) AS basket_size, b[-1] AS last_product,
           CAST(len([n FOR n IN b IF n = b[-1]]) AS INTEGER) AS last_count,
           CAST(list_position(b, b[-1]) - 1 AS INTEGER) AS last_first_index,
           array_to_string(b[1:3], '|') AS first_three, array_to_string(list_reverse(b), '|') AS reversed,
           array_to_string(['Box'] || b[1:last_first_index] || b[last_first_index + 2:]
                           || ['Card', 'Receipt'], '|') AS edited,
           array_to_string(list_sort(list_distinct([n FOR n IN b || ['Box', 'Card'] IF n <> b[-1]])),
                           '|') AS name_set
    FROM (SELECT doc_id, [{json_text("item", "$.product_name")} FOR item IN items
                          IF json_type(item, '$.product_name') = 'VARCHAR'] AS b
          FROM {_DOCUMENTS_SQL})
    WHERE len(b) > 0
"""


def _read_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "order_documents"))
