"""Table maintenance reports: incremental loads, corrections, schema evolution and save modes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.numbers import line_amount
from tillhouse.jobs.high_water import IncrementalExtract, IncrementalReplica
from tillhouse.jobs.revenue_summary import RevenueSummary
from tillhouse.operators.changes import delete_rows
from tillhouse.operators.joins import key_counts
from tillhouse.operators.ordering import ascending
from tillhouse.operators.sets import union_by_name
from tillhouse.plans.sql_parts import ORDERS_SQL, SALES_FACT_SQL, strict_timestamp
from tillhouse.runtime import new_scratch_folder
from tillhouse.sources.dataset import read_table
from tillhouse.sources.evolving_table import EvolvingTable
from tillhouse.sources.literals import literal_table
from tillhouse.sources.parquet_files import save_and_count
from tillhouse.sources.stored_tables import StoredTable

# The ledger is read every six months. None means no cutoff: read all available rows.
_MID_2024 = datetime(2024, 7, 1)
_START_2025 = datetime(2025, 1, 1)
_MID_2025 = datetime(2025, 7, 1)
REPLICATION_TIMES = (_MID_2024, _START_2025, _MID_2025, None)
EXTRACT_TIMES = (_MID_2024, *REPLICATION_TIMES)
LOOK_BACK = timedelta(days=7)

SECOND_YEAR = date(2025, 1, 1)


def high_watermark_extract(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime | None] = EXTRACT_TIMES,
) -> DataFrame:
    """Run an incremental extract of the payment ledger at each cutoff and return every run's rows."""
    ledger = read_table(spark, data_dir, "payment_txns")
    schema = ledger.select(
        "txn_id", "customer_id", "amount", "status", "updated_at"
    ).schema
    output_dir = new_scratch_folder(spark, "extracts")
    extract = IncrementalExtract(
        spark, output_dir, "payment_txns", schema, "updated_at"
    )
    for cutoff in cutoffs:
        extract.run(_filter_committed_before(ledger, cutoff).select(*schema.names))
    return extract.rows.read()


HIGH_WATER_EXTRACT_SQL = """
    WITH runs (run_no, previous, cutoff) AS (VALUES
        (1, TIMESTAMP '-infinity', TIMESTAMP '2024-07-01'), (2, '2024-07-01', '2024-07-01'),
        (3, '2024-07-01', '2025-01-01'), (4, '2025-01-01', '2025-07-01'), (5, '2025-07-01', 'infinity')
    ), marks AS (
        SELECT *, (SELECT max(updated_at) FROM payment_txns WHERE committed_at < previous) AS mark_before
        FROM runs
    )
    SELECT run_no, mark_before, txn_id, customer_id, amount, status, updated_at
    FROM marks JOIN payment_txns
    ON committed_at < cutoff AND (mark_before IS NULL OR updated_at > mark_before)
"""


def high_watermark_lookback_merge(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime | None] = REPLICATION_TIMES,
    look_back: timedelta = LOOK_BACK,
) -> DataFrame:
    """Upsert the payment ledger into a replica at each cutoff and return one row per transaction."""
    ledger = read_table(spark, data_dir, "payment_txns")
    replica = IncrementalReplica(
        spark,
        new_scratch_folder(spark, "replica"),
        "txn_id bigint, status string, amount double, updated_at timestamp_ntz,"
        " committed_at timestamp_ntz",
        key="txn_id",
        version="updated_at",
        look_back=look_back,
        tie_break=ascending("committed_at", "status", "amount"),
    )
    for cutoff in cutoffs:
        replica.run(_filter_committed_before(ledger, cutoff))
    return replica.rows.read()


HIGH_WATER_LOOKBACK_MERGE_SQL = f"""
    WITH ledger AS (
        SELECT txn_id, status, amount, {strict_timestamp("updated_at", "%Y-%m-%d %H:%M")} AS updated_at,
               committed_at
        FROM payment_txns
    ), runs (previous, cutoff) AS (VALUES
        (TIMESTAMP '-infinity', TIMESTAMP '2024-07-01'), ('2024-07-01', '2025-01-01'),
        ('2025-01-01', '2025-07-01'), ('2025-07-01', 'infinity')
    ), marks AS (
        SELECT cutoff, (SELECT max(updated_at) FROM ledger WHERE committed_at < previous) AS mark
        FROM runs
    )
    SELECT ledger.* FROM marks JOIN ledger
    ON committed_at < cutoff AND updated_at > coalesce(mark - INTERVAL 7 DAY, '-infinity')
    QUALIFY row_number() OVER (
        PARTITION BY txn_id ORDER BY updated_at DESC, committed_at, status, amount) = 1
"""


def product_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue summary after each step: load the first year, load the rest, delete cancellations."""
    products = read_table(spark, data_dir, "retail_products")
    first_year_orders, remaining_orders = _split_orders_by_year(spark, data_dir)
    summary = RevenueSummary(spark, new_scratch_folder(spark, "product-revenue"))
    refreshes = [
        summary.append(first_year_orders, products, "first-year"),
        summary.append(remaining_orders, products, "second-year"),
        summary.delete(F.col("status") == "cancelled"),
    ]
    return union_by_name(
        df.select(F.lit(refresh_no).alias("refresh_no"), "*")
        for refresh_no, df in enumerate(refreshes, 1)
    )


PRODUCT_REVENUE_REFRESH_SQL = " UNION ALL ".join(
    f"""
    SELECT {refresh_no} AS refresh_no, product_id, sum(total_amount) AS revenue, count(*) AS fact_rows
    FROM {SALES_FACT_SQL} WHERE {predicate} GROUP BY product_id
    """
    for refresh_no, predicate in enumerate(
        ["order_date < '2025-01-01'", "true", "status IS DISTINCT FROM 'cancelled'"], 1
    )
)


def order_table_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert orders found only in payments, clamp quantities to at least 1 and delete cancelled orders."""
    orders = read_table(spark, data_dir, "retail_orders").select(
        "order_id", "customer_id", "product_id", "price", "quantity", "status"
    )
    table = StoredTable(spark, new_scratch_folder(spark, "orders"), orders.schema)
    payments = read_table(spark, data_dir, "payment_txns")
    missing_orders = (
        key_counts(table.replace(orders), payments, "order_id")
        .where("lefts = 0")
        .dropna()
    )
    table.append(missing_orders.select("order_id", F.lit("pending").alias("status")))
    table.update({"quantity": 1}, where=F.col("quantity") < 1)
    return table.delete(where=F.col("status") == "cancelled")


ORDER_TABLE_CORRECTIONS_SQL = """
    SELECT order_id, customer_id, product_id, price,
           CASE WHEN quantity < 1 THEN 1 ELSE quantity END AS quantity, status
    FROM retail_orders WHERE status IS DISTINCT FROM 'cancelled'
    UNION ALL BY NAME
    SELECT order_id, 'pending' AS status
    FROM (SELECT order_id FROM payment_txns EXCEPT SELECT order_id FROM retail_orders)
    WHERE order_id IS NOT NULL
"""


def order_table_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders table after evolving its schema between the first year's load and the next."""
    first_year_orders, remaining_orders = _split_orders_by_year(spark, data_dir)
    initial_load = first_year_orders.select(
        "order_id", "order_date", "quantity", "price", "status"
    )
    table = EvolvingTable.create(
        spark, new_scratch_folder(spark, "orders"), initial_load.schema
    )
    table.append(initial_load)
    wide_decimal = "decimal(15,2)"
    table.alter(
        drop=["status"],
        rename={"price": "unit_price"},
        widen={"unit_price": wide_decimal, "quantity": "bigint"},
        add={"total_price": wide_decimal},
    )
    price_columns = F.col("price").alias("unit_price"), line_amount().try_cast(
        wide_decimal
    ).alias("total_price")
    table.append(
        remaining_orders.select("order_id", "order_date", "quantity", *price_columns)
    )
    return table.read()


ORDER_TABLE_EVOLUTION_SQL = f"""
    SELECT order_id, order_date, CAST(quantity AS BIGINT) AS quantity,
           CAST(price AS DECIMAL(15, 2)) AS unit_price,
           CASE WHEN order_date < '2025-01-01' THEN NULL ELSE TRY_CAST(amount AS DECIMAL(15, 2)) END
               AS total_price
    FROM {ORDERS_SQL}
"""


def table_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customers to one table five times and report the outcome of each save mode."""
    customers = read_table(spark, data_dir, "retail_customers")
    path = new_scratch_folder(spark, "customers")
    results = [
        save_and_count(customers, path, mode)
        for mode in ("error", "append", "ignore", "error")
    ]
    results.append(save_and_count(customers.distinct(), path, "overwrite"))
    return literal_table(
        spark,
        [(write_no, *result) for write_no, result in enumerate(results, 1)],
        "write_no int, save_mode string, outcome string, rows_written bigint, table_rows bigint",
    )


TABLE_SAVE_MODES_SQL = """
    SELECT unnest([1, 2, 3, 4, 5]) AS write_no,
           unnest(['error', 'append', 'ignore', 'error', 'overwrite']) AS save_mode,
           unnest(['created', 'appended', 'skipped', 'refused', 'replaced']) AS outcome,
           unnest([n, n, 0, 0, d]) AS rows_written, unnest([n, 2 * n, 2 * n, 2 * n, d]) AS table_rows
    FROM (SELECT count(*) AS n, count(DISTINCT c) AS d FROM retail_customers c)
"""


def _filter_committed_before(ledger: DataFrame, cutoff: datetime | None) -> DataFrame:
    return (
        ledger
        if cutoff is None
        else ledger.where(F.col("committed_at") < timestamp_ntz_literal(cutoff))
    )


def _split_orders_by_year(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    orders = read_table(spark, data_dir, "retail_orders")
    is_first_year = F.col("order_date") < SECOND_YEAR
    return orders.where(is_first_year), delete_rows(orders, is_first_year)
