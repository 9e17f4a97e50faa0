"""Publish DataFrames to named tables in any catalog registered with the session."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions.columns import quoted
from tillhouse.operators.changes import conform_to_schema
from tillhouse.operators.cleaning import rename_all

log = logging.getLogger(__name__)

SESSION_CATALOG = "spark_catalog"
MODES = ("append", "overwrite")


class PublishResult(NamedTuple):
    """The fully qualified table name, its row count before the write, and the number of rows written."""

    table: str
    rows_before: int
    rows_written: int


def publish_table(
    df: DataFrame, database: str, schema: str, table: str, mode: str = "append"
) -> PublishResult:
    """Append to or overwrite a table, creating the schema and table if they do not exist.

    ``database`` is the name of a Spark catalog. Schema, table and column names are uppercased.
    Columns are matched to an existing table by name: missing columns are filled with null and unknown
    columns are rejected. Row counts are queried from the table, so they assume no concurrent writers.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    spark = df.sparkSession
    df = rename_all(df, str.upper)
    namespace = f"{quoted(database)}.{quoted(schema.upper())}"
    qualified_name = f"{namespace}.{quoted(table.upper())}"
    try:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
        if not spark.catalog.tableExists(qualified_name):
            df.limit(0).write.saveAsTable(qualified_name)
        target_df = rename_all(spark.table(qualified_name), str.upper)
        rows_before = target_df.count()
        conform_to_schema(df, target_df.schema).write.insertInto(
            qualified_name, overwrite=mode == "overwrite"
        )
    except Exception as error:
        log.error("the %s to %s failed: %s", mode, qualified_name, error)
        raise
    rows_written = spark.table(qualified_name).count() - (
        rows_before if mode == "append" else 0
    )
    log.info("the %s to %s stored %d rows", mode, qualified_name, rows_written)
    return PublishResult(qualified_name, rows_before, rows_written)
