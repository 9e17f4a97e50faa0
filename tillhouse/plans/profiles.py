"""Data profiling queries: distributions, missing values, key skew and join cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_amount
from tillhouse.operators import profiling
from tillhouse.operators.joins import join_cardinality
from tillhouse.operators.sets import union_with_source
from tillhouse.plans.sql_parts import ORDERS_SQL
from tillhouse.runtime import get_shuffle_partitions
from tillhouse.sources.dataset import read_table
from tillhouse.sources.synthetic import generate_sales

PROFILED_TABLES = (
    "retail_orders",
    "retail_customers",
    "retail_products",
    "payment_txns",
)
GROUPING_KEYS = ("customer_id", "product_id", "region", "status")
RELATIONS = {
    "orders_customers": ("retail_orders", "retail_customers", "customer_id"),
    "orders_products": ("retail_orders", "retail_products", "product_id"),
    "txns_orders": ("payment_txns", "retail_orders", "order_id"),
}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8%.
SKETCH_BITS = 14


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviations, min/max and quartiles of quantity, price and amount."""
    orders = read_table(spark, data_dir, "retail_orders")
    return profiling.describe(
        orders.select("quantity", "price", line_amount().alias("amount"))
    )


NUMERIC_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(v) AS value_count,
           CAST(sum({column}) AS DOUBLE) / count(v) AS mean_value,
           stddev_samp(v) AS std_sample, stddev_pop(v) AS std_population, min(v) AS min_value,
           quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
           max(v) AS max_value
    FROM (SELECT *, CAST({column} AS DOUBLE) AS v FROM {ORDERS_SQL})
    """ for column in ("quantity", "price", "amount"))


def price_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per region from compact per-task quantile sketches."""
    probabilities = list(profiling.QUARTILES.values())
    estimates = F.percentile_approx("price", probabilities, QUANTILE_ACCURACY)
    return (
        read_table(spark, data_dir, "retail_orders")
        .where(F.isnotnull("price"))
        .groupBy("region")
        .agg(
            F.count("*").alias("value_count"),
            F.min("price").alias("min_price"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(profiling.QUARTILES)
            ),
            F.max("price").alias("max_price"),
        )
    )


def distinct_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per region and month with HyperLogLog, without shuffling customer IDs."""
    sketch = F.hll_sketch_agg("customer_id", SKETCH_BITS)
    # Union the sketch with itself; otherwise its estimate depends on the input row order.
    estimate = F.hll_sketch_estimate(F.hll_union(sketch, sketch))
    return (
        read_table(spark, data_dir, "retail_orders")
        .groupBy("region", F.trunc("order_date", "month").alias("month_start"))
        .agg(F.count("*").alias("order_rows"), estimate.alias("buyers_estimate"))
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the four main tables, per column and per table."""
    profiles = {
        table: profiling.missing_values(read_table(spark, data_dir, table))
        for table in PROFILED_TABLES
    }
    return union_with_source(profiles, "table_name")


NULL_PROFILE_SQL = " UNION ALL ".join(f"""(
    WITH flags AS (
        SELECT row_number() OVER () AS row_no,
               COLUMNS(*) IS NULL
                   OR (typeof(COLUMNS(*)) = 'DOUBLE' AND ends_with(COLUMNS(*)::VARCHAR, 'nan'))
        FROM {table}
    ), gaps AS (
        FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (row_no)) INTO NAME gap_column VALUE missing)
        WHERE missing
    )
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count,
           count(row_no) AS null_count, count(DISTINCT row_no) AS rows_with_null,
           count(row_no) > 0 AS has_nulls
    FROM (SELECT column_name FROM (DESCRIBE {table}) UNION ALL SELECT '*')
    LEFT JOIN gaps ON column_name IN (gap_column, '*')
    GROUP BY column_name
    )""" for table in PROFILED_TABLES)


def payment_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per payment method, most frequent first."""
    return profiling.value_counts(
        read_table(spark, data_dir, "payment_txns"), "payment"
    )


PAYMENT_METHOD_COUNTS_SQL = """
    SELECT payment, count(*) AS row_count FROM payment_txns WHERE payment IS NOT NULL GROUP BY payment
"""


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order row counts per value of each grouping key to identify hot keys."""
    return profiling.key_frequencies(
        read_table(spark, data_dir, "retail_orders"), GROUPING_KEYS
    )


KEY_SKEW_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, CAST({column} AS VARCHAR) AS key_value, count(*) AS row_count,
           count(*) / sum(count(*)) OVER () AS row_share,
           count(*) / (sum(count(*)) OVER () / count(*) OVER ()) AS skew_factor
    FROM retail_orders GROUP BY {column}
    """ for column in GROUPING_KEYS)


def partition_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per partition for three layouts: as stored, by region and by salted region."""
    orders = read_table(spark, data_dir, "retail_orders")
    salt = F.pmod(F.xxhash64("order_id"), F.lit(get_shuffle_partitions(spark)))
    layouts = {
        "as_stored": [],
        "by_region": ["region"],
        "by_salted_region": ["region", salt],
    }
    sizes = {
        name: profiling.partition_sizes(orders, keys) for name, keys in layouts.items()
    }
    return union_with_source(sizes, "layout")


def join_cardinality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each relation's output row count per join type and whether it is many-to-one."""
    audits = {
        name: join_cardinality(
            read_table(spark, data_dir, left), read_table(spark, data_dir, right), key
        )
        for name, (left, right, key) in RELATIONS.items()
    }
    return union_with_source(audits, "relation")


JOIN_CARDINALITY_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT *, repeated_right_keys = 0 AS many_to_one FROM (
        SELECT '{name}' AS relation,
            (SELECT count(*) FROM {left} JOIN {right} USING ({key})) AS inner_rows,
            (SELECT count(*) FROM {left} LEFT JOIN {right} USING ({key})) AS left_rows,
            (SELECT count(*) FROM {left} RIGHT JOIN {right} USING ({key})) AS right_rows,
            (SELECT count(*) FROM {left} FULL JOIN {right} USING ({key})) AS full_rows,
            (SELECT count(*) FROM {left} l JOIN {right} r ON l.{key} IS NOT DISTINCT FROM r.{key})
                AS null_safe_rows,
            (SELECT count({key}) FROM (SELECT {key} FROM {right} GROUP BY 1 HAVING count(*) > 1))
                AS repeated_right_keys
    )
    """ for name, (left, right, key) in RELATIONS.items())


def synthetic_sales_generate(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Generate random sales with uniform and skewed region keys, matching the orders table's row count."""
    return generate_sales(
        spark, read_table(spark, data_dir, "retail_orders").count(), seed
    )
