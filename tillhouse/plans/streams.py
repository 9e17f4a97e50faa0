"""Output of the streaming jobs after they process all available rows of a source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.revenue import TOP_PRODUCTS_SQL
from tillhouse.runtime import new_scratch_folder
from tillhouse.sources.dataset import read_table, stream_table
from tillhouse.streaming.error_delivery import ErrorDelivery
from tillhouse.streaming.failure_alarms import FailureAlarms
from tillhouse.streaming.top_products import LiveTopProducts


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product names by revenue, updated incrementally from the order stream."""
    job = LiveTopProducts(spark, new_scratch_folder(spark, "live-top-products"))
    job.run(
        stream_table(spark, data_dir, "retail_orders"),
        read_table(spark, data_dir, "retail_products"),
    )
    return job.ranking.read()


STREAM_TOP_PRODUCTS_SQL = TOP_PRODUCTS_SQL


def stream_failure_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alarm for each job step and five-minute window whose failures sum to at least one."""
    job = FailureAlarms(spark, new_scratch_folder(spark, "failure-alarms"))
    job.run(stream_table(spark, data_dir, "job_metrics"))
    return job.alarms()


STREAM_FAILURE_ALARM_SQL = """
    SELECT job_name, regexp_replace(metric_name, '_failure$', '') AS step,
           time_bucket(INTERVAL 5 MINUTE, ts) AS period_start,
           time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS period_end, sum(value) AS failures
    FROM job_metrics WHERE ends_with(metric_name, '_failure') GROUP BY ALL HAVING failures >= 1
"""


def stream_error_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the error stream, regardless of how often or how late duplicates arrive."""
    job = ErrorDelivery(spark, new_scratch_folder(spark, "error-delivery"))
    job.run(stream_table(spark, data_dir, "error_events"))
    return job.delivered()


STREAM_ERROR_DEDUP_SQL = """
    SELECT DISTINCT message_id, ts, source, coalesce(upper(severity), 'ERROR') AS severity, error_type,
           error_message
    FROM error_events
"""
