"""Load JSON documents into a raw table, then extract typed rows from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.json_values import extract_fields
from tillhouse.operators.documents import with_parsed_json
from tillhouse.retail.order_documents import order_lines
from tillhouse.runtime import cached
from tillhouse.sources.json_files import read_documents
from tillhouse.sources.parquet_files import publish, publish_all

CUSTOMER_SCHEMA = "customer_id bigint, name string, city string, signup_date date"


def load_customer_arrays(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Reload ``raw_customers`` and ``customers`` from files that each contain one JSON array."""
    raw = publish(read_documents(spark, folder, arrays=True), f"{output}/raw_customers")
    return publish(
        raw.select(*extract_fields("document", CUSTOMER_SCHEMA)), f"{output}/customers"
    )


def load_order_documents(payloads: DataFrame, output: str) -> DataFrame:
    """Reload ``raw_documents``, ``rejected_documents`` and ``order_lines``; return ``order_lines``.

    ``payloads`` has ``doc_id`` and ``body`` columns. A row is rejected unless its ``body`` is a
    single valid JSON object.
    """
    is_valid = F.isnotnull("document")
    parsed = with_parsed_json(payloads, "body").withColumn(
        "body", F.when(~is_valid, F.col("body"))
    )
    with cached(parsed) as documents:
        tables = {
            "raw_documents": documents.where(is_valid).select("doc_id", "document"),
            "rejected_documents": documents.where(~is_valid).select("doc_id", "body"),
        }
        raw = publish_all(payloads.sparkSession, tables, output)["raw_documents"]
    return publish(order_lines(raw), f"{output}/order_lines")
