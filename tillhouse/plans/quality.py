"""Data quality rule and SLA checks for the retail tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.dead_letters import route_dead_letters
from tillhouse.jobs.quality_run import assess_retail_tables, publish_assessment
from tillhouse.plans.sql_parts import strict_date, strip_whitespace
from tillhouse.quality.rules import ForeignKey, HasFormat, OneOf, Unique
from tillhouse.quality.suite import evaluate, find_invalid_values
from tillhouse.retail.standards import order_rules, load_tables_with_rules
from tillhouse.runtime import new_scratch_folder
from tillhouse.sources.dataset import AS_OF, read_table


def quality_rule_suite(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Evaluate the customer, order and payment quality rules, returning one result per rule."""
    return evaluate(load_tables_with_rules(spark, data_dir, as_of.date()))


def quality_sla_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check each table's freshness, pass rate, volume and load latency against its SLA thresholds."""
    return assess_retail_tables(spark, data_dir, as_of).service_levels


def quality_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return rule failures and SLA breaches as a single alert feed."""
    return assess_retail_tables(spark, data_dir, as_of).alerts()


def quality_run_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the full data quality job and return its per-table and overall summary."""
    assessment = assess_retail_tables(spark, data_dir, as_of)
    return publish_assessment(assessment, new_scratch_folder(spark, "quality")).summary


def quality_offending_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all values that violate a uniqueness, format, allowed-value or foreign-key rule."""
    tables = load_tables_with_rules(spark, data_dir, AS_OF.date())
    return find_invalid_values(tables, (Unique, HasFormat, OneOf, ForeignKey))


def order_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dead-letter message for each order that fails a row-level or customer foreign-key rule."""
    rules = order_rules(read_table(spark, data_dir, "retail_customers"))
    orders = read_table(spark, data_dir, "retail_orders")
    routed = route_dead_letters(
        orders, rules, "retail_orders", new_scratch_folder(spark, "screened-orders")
    )
    return routed.dead_letters.select(
        "message_id",
        "severity",
        "error_type",
        "row.source_file",
        "row.order_id",
        "row.customer_id",
        F.array_join("failed_columns", ",").alias("failed_columns"),
        F.size("failed_columns").alias("failed_count"),
    )


def _not_blank_sql(column: str) -> str:
    return f"{strip_whitespace(column)} <> ''"


def _is_unique_sql(columns: str) -> str:
    return f"count(*) OVER (PARTITION BY {columns}) = 1"


_EMAIL_PATTERN = r"[\pL\pM\p{Nd}_.-]+@[\pL\pM\p{Nd}_.-]+\.[\pL\pM\p{Nd}_]{2,}"

# SQL predicates that a valid row must satisfy, keyed by table and then by (rule, column).
_CONDITIONS = {
    "retail_customers": {
        ("not_null", "customer_id"): "customer_id IS NOT NULL",
        ("not_null", "name"): _not_blank_sql("name"),
        ("not_null", "email"): _not_blank_sql("email"),
        ("unique", "customer_id"): _is_unique_sql("customer_id"),
        ("range", "age"): "age BETWEEN 0 AND 120",
        (
            "format",
            "email",
        ): f"({_not_blank_sql('email')}) IS NOT TRUE OR regexp_full_match(email, '{_EMAIL_PATTERN}')",
        (
            "no_future",
            "signup_date",
        ): f"({strict_date('signup_date')} > DATE '2026-01-01') IS NOT TRUE",
        (
            "values",
            "country",
        ): "country IN ('US', 'UK', 'CA', 'AU', 'DE', 'FR', 'JP', 'IN')",
    },
    "retail_orders": {
        ("not_null", "order_id"): "order_id IS NOT NULL",
        ("not_null", "product_id"): "product_id IS NOT NULL",
        ("unique", "order_id"): _is_unique_sql("order_id"),
        ("range", "price"): "price BETWEEN 0.01 AND 50000",
        ("range", "quantity"): "quantity BETWEEN 1 AND 9999",
        (
            "values",
            "status",
        ): "status IN ('completed', 'shipped', 'pending', 'cancelled')",
        (
            "fk",
            "customer_id",
        ): "customer_id IN (SELECT customer_id FROM retail_customers)",
    },
    "payment_txns": {
        ("not_null", "txn_id"): "txn_id IS NOT NULL",
        ("not_null", "payment"): _not_blank_sql("payment"),
        ("unique", "txn_id"): _is_unique_sql("txn_id"),
        ("no_duplicate_rows", "*"): _is_unique_sql("payment_txns"),
        ("range", "amount"): "amount BETWEEN 0.01 AND 100000",
        (
            "values",
            "payment",
        ): "payment IN ('credit_card', 'debit_card', 'paypal', 'bank_transfer')",
        ("fk", "order_id"): "order_id IN (SELECT order_id FROM retail_orders)",
    },
}

_FAILS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name,
           count(*) FILTER (met IS NOT TRUE) AS fails
    FROM (SELECT {condition} AS met FROM {table})
    """
    for table, conditions in _CONDITIONS.items()
    for (rule, column), condition in conditions.items()
)

QUALITY_RULE_SUITE_SQL = f"""
    SELECT table_name, rule, column_name, fails = 0 AS passed, fails
    FROM ({_FAILS_SQL} UNION ALL
          SELECT 'retail_customers', 'row_count', '*', CAST(count(*) = 0 AS BIGINT)
          FROM retail_customers)
"""

QUALITY_SLA_CHECKS_SQL = f"""
    WITH rules AS ({QUALITY_RULE_SUITE_SQL}),
    limits (table_name, hours, rate, most_rows, seconds, volume) AS (VALUES
        ('retail_customers', 24, 90, 1000000, 300, (SELECT count(*) FROM retail_customers)),
        ('retail_orders', 6, 95, 5000000, 600, (SELECT count(*) FROM retail_orders)),
        ('payment_txns', 1, 98, 50000000, 120, (SELECT count(*) FROM payment_txns))
    ), checks (table_name, check_name, observed, threshold) AS (
        SELECT table_name, 'freshness', (
            SELECT date_diff('microsecond', max(ts), TIMESTAMP '2026-01-01') / 1e6 / 3600
            FROM job_metrics WHERE job_name = table_name AND metric_name = 'load_success'
        ), hours FROM limits
        UNION ALL
        SELECT table_name, 'pass_rate', round_even(100 * avg(passed::INTEGER), 0), min(rate)
        FROM limits JOIN rules USING (table_name) GROUP BY table_name
        UNION ALL
        SELECT table_name, 'volume', volume, most_rows FROM limits
        UNION ALL
        SELECT table_name, 'latency', (
            SELECT value FROM job_metrics WHERE job_name = table_name AND metric_name = 'load_duration'
            ORDER BY ts DESC, value DESC LIMIT 1
        ), seconds FROM limits
    )
    SELECT * REPLACE (CAST(threshold AS BIGINT) AS threshold),
           coalesce(CASE check_name WHEN 'pass_rate' THEN observed >= threshold
                                    WHEN 'volume' THEN observed BETWEEN 1 AND threshold
                                    ELSE observed <= threshold END, false) AS passed
    FROM checks
"""

_RESULTS_SQL = f"""(
    SELECT 'rule' AS kind, table_name, rule AS check_name, column_name,
           CAST(fails AS DOUBLE) AS observed, CAST(0 AS BIGINT) AS threshold, passed
    FROM ({QUALITY_RULE_SUITE_SQL})
    UNION ALL
    SELECT 'sla', table_name, check_name, '*', observed, threshold, passed
    FROM ({QUALITY_SLA_CHECKS_SQL})
)"""

QUALITY_ALERTS_SQL = f"SELECT * EXCLUDE (passed) FROM {_RESULTS_SQL} WHERE NOT passed"

QUALITY_RUN_REPORT_SQL = f"""
    SELECT coalesce(table_name, 'all') AS scope,
           count(*) FILTER (kind = 'rule') AS rules_total,
           count(*) FILTER (kind = 'rule' AND passed) AS rules_passed,
           rules_total - rules_passed AS rules_failed,
           CAST(round_even(100 * rules_passed / rules_total, CAST(table_name IS NOT NULL AS INTEGER))
                AS DECIMAL(4, 1)) AS pass_rate,
           count(*) FILTER (kind = 'sla') AS sla_total,
           count(*) FILTER (kind = 'sla' AND passed) AS sla_passed,
           sla_total - sla_passed AS sla_failed
    FROM {_RESULTS_SQL} GROUP BY ROLLUP (table_name)
"""

QUALITY_OFFENDING_VALUES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name,
           CAST({column} AS VARCHAR) AS bad_value, count(*) AS row_count
    FROM (SELECT {column}, {condition} AS met FROM {table}) WHERE met IS NOT TRUE GROUP BY {column}
    """
    for table, conditions in _CONDITIONS.items()
    for (rule, column), condition in conditions.items()
    if rule in ("unique", "format", "values", "fk")
)

_FAILED_ORDER_COLUMNS_SQL = ", ".join(
    f"CASE WHEN ({condition}) IS NOT TRUE THEN '{column}' END"
    for (rule, column), condition in _CONDITIONS["retail_orders"].items()
    if rule != "unique"
)

ORDER_DEAD_LETTERS_SQL = f"""
    SELECT 'ERROR' AS severity, 'ValidationError' AS error_type, source_file, order_id, customer_id,
           failed_columns, CAST(len(string_split(failed_columns, ',')) AS INTEGER) AS failed_count
    FROM (SELECT *, concat_ws(',', {_FAILED_ORDER_COLUMNS_SQL}) AS failed_columns FROM retail_orders)
    WHERE failed_columns <> ''
"""
