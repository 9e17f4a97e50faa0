"""Reports that write the orders in different storage layouts."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import map_values_by_lookup
from tillhouse.functions.numbers import MONEY_TYPE, line_amount
from tillhouse.jobs import file_layout
from tillhouse.jobs.backfill import PartitionedStore
from tillhouse.operators.cleaning import rename_all
from tillhouse.operators.ordering import ascending, descending
from tillhouse.operators.sets import union_with_source
from tillhouse.plans.sql_parts import ORDERS_SQL
from tillhouse.runtime import run_concurrently, new_scratch_folder
from tillhouse.sources.catalog_tables import SESSION_CATALOG, publish_table
from tillhouse.sources.dataset import read_table
from tillhouse.sources.parquet_files import publish

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "price",
    "status",
)


def partitioned_store_month_read(
    spark: SparkSession, data_dir: str, month: int = 3
) -> DataFrame:
    """Write the orders partitioned by month and read back one partition."""
    orders = read_table(spark, data_dir, "retail_orders").select(*ORDER_COLUMNS)
    with_date_parts = orders.withColumns(
        {"year": F.year("order_date"), "month": F.month("order_date")}
    )
    stored = publish(
        with_date_parts,
        new_scratch_folder(spark, "orders-by-month"),
        folder_per="month",
    )
    return stored.where(F.col("month") == month)


PARTITIONED_STORE_MONTH_READ_SQL = """
    SELECT order_id, customer_id, product_id, order_date, quantity, price, status,
           CAST(year(order_date) AS INTEGER) AS year, 3 AS month
    FROM retail_orders WHERE month(order_date) = 3
"""


def order_partition_backfill(
    spark: SparkSession, data_dir: str, first_late_file: str = "orders_20251201.csv"
) -> DataFrame:
    """Backfill two batches into a store partitioned by order date, replay the second, and read the store."""
    orders = read_table(spark, data_dir, "retail_orders").select(
        *ORDER_COLUMNS, "source_file"
    )
    store = PartitionedStore(
        spark, new_scratch_folder(spark, "orders-by-day"), orders.schema, "order_date"
    )
    is_first_batch = F.col("source_file") < first_late_file
    for run_no, batch_filter in (
        (1, is_first_batch),
        (2, ~is_first_batch),
        (2, ~is_first_batch),
    ):
        store.backfill(orders.where(batch_filter), run_no)
    return store.read().drop("delivered_in")


ORDER_PARTITION_BACKFILL_SQL = f"""
    SELECT {", ".join(ORDER_COLUMNS)}, source_file,
           max(if(source_file < 'orders_20251201.csv', 1, 2)) OVER (PARTITION BY order_date) AS run_no
    FROM retail_orders
"""


def database_table_publish(
    spark: SparkSession, data_dir: str, database: str = SESSION_CATALOG
) -> DataFrame:
    """Write distinct dated orders to a catalog table (append, overwrite, append) and read it back."""
    schema = f"PUBLISHED_{uuid.uuid4().hex}"
    order_date = F.col("order_date")
    if database == SESSION_CATALOG:
        spark.sql(
            f"CREATE SCHEMA {schema} LOCATION {{path}}",
            path=new_scratch_folder(spark, "published"),
        )
    orders = (
        read_table(spark, data_dir, "retail_orders")
        .select(*ORDER_COLUMNS, "region")
        .distinct()
    )
    writes = {
        1: (order_date < date(2024, 7, 1), "append"),
        2: (order_date < date(2025, 1, 1), "overwrite"),
        3: (order_date >= date(2025, 1, 1), "append"),
    }
    reports = {
        n: publish_table(
            orders.where(predicate).withColumn("write_no", F.lit(n)),
            database,
            schema,
            "orders",
            mode,
        )
        for n, (predicate, mode) in writes.items()
    }
    counts = {
        name: map_values_by_lookup(
            "write_no", {n: getattr(report, name) for n, report in reports.items()}
        ).cast("bigint")
        for name in ("rows_written", "rows_before")
    }
    return rename_all(spark.table(reports[3].table), str.lower).withColumns(counts)


DATABASE_TABLE_PUBLISH_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY write_no) AS rows_written,
           CASE write_no WHEN 2 THEN count(*) FILTER (order_date < DATE '2024-07-01') OVER ()
                ELSE count(*) FILTER (write_no = 2) OVER () END AS rows_before
    FROM (SELECT DISTINCT {", ".join(ORDER_COLUMNS)}, region,
                 if(order_date < DATE '2025-01-01', 2, 3) AS write_no
          FROM retail_orders WHERE order_date IS NOT NULL)
"""


def sorted_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all orders with row numbers, sorted by region, date, amount and ID."""
    orders = read_table(spark, data_dir, "retail_orders").select(
        "region", "order_date", line_amount().alias("amount"), "order_id"
    )
    sort_keys = (
        descending("region")
        + ascending("order_date")
        + descending("amount")
        + ascending("order_id")
    )
    return file_layout.export_sorted(
        orders, sort_keys, new_scratch_folder(spark, "sorted-orders")
    )


SORTED_ORDER_EXPORT_SQL = f"""
    SELECT row_number() OVER (ORDER BY region DESC, order_date, amount DESC, order_id) AS position,
           region, order_date, amount, order_id
    FROM {ORDERS_SQL}
"""


def order_layout_rewrite(
    spark: SparkSession,
    data_dir: str,
    initial_file_count: int = 20,
    target_file_count: int = 5,
    key_column: str = "customer_id",
    range_column: str = "price",
) -> DataFrame:
    """Return file statistics and control totals for repartitioned, compacted and clustered order layouts."""
    orders = read_table(spark, data_dir, "retail_orders")
    output_dir = new_scratch_folder(spark, "layouts")
    repartitioned, by_key, by_range = run_concurrently(
        spark,
        lambda: file_layout.write_repartitioned(
            orders, f"{output_dir}/even", initial_file_count
        ),
        lambda: file_layout.write_by_key(
            orders, f"{output_dir}/by_key", target_file_count, key_column
        ),
        lambda: file_layout.write_by_range(
            orders, f"{output_dir}/by_range", target_file_count, range_column
        ),
    )
    layouts = {
        "even": (repartitioned, None),
        "fewer": (
            file_layout.write_coalesced(
                repartitioned, f"{output_dir}/fewer", target_file_count
            ),
            None,
        ),
        "by_key": (by_key, key_column),
        "by_range": (by_range, range_column),
    }
    layout_stats = {
        name: file_layout.inspect_layout(stored, clustered_by, ["quantity", "price"])
        for name, (stored, clustered_by) in layouts.items()
    }
    return union_with_source(layout_stats, "layout").withColumn(
        "price_sum", F.col("price_sum").cast(MONEY_TYPE)
    )
