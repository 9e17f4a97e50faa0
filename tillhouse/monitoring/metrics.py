"""Aggregations over the metrics emitted by monitored jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import strip_suffix_or_null

# Step-level metric name suffixes, followed by run-level metric names.
SUCCESS = "_success"
FAILURE = "_failure"
DURATION = "_duration"
RUN_SUCCESS = "RunSuccess"
RUN_FAILURE = "RunFailure"
ROWS_LOADED = "RowsLoaded"
WHOLE_RUN = "(run)"


def summarize_steps(metrics: DataFrame) -> DataFrame:
    """Aggregate successes, failures and durations per job and step; run-level metrics use step ``(run)``."""
    name = F.col("metric_name")
    step = F.coalesce(
        *(
            strip_suffix_or_null(name, suffix)
            for suffix in (SUCCESS, FAILURE, DURATION)
        ),
        F.when(name.isin(RUN_SUCCESS, RUN_FAILURE, ROWS_LOADED), WHOLE_RUN),
    )

    def value_if(condition: Column) -> Column:
        return F.when(condition, F.col("value"))

    def sum_metric(suffix: str, run_metric: str) -> Column:
        return F.coalesce(
            F.sum(value_if(name.endswith(suffix) | (name == run_metric))), F.lit(0.0)
        )

    duration_seconds = value_if(name.endswith(DURATION))
    return (
        metrics.withColumn("step", step)
        .where(F.isnotnull("step"))
        .groupBy("job_name", "step")
        .agg(
            sum_metric(SUCCESS, RUN_SUCCESS).alias("successes"),
            sum_metric(FAILURE, RUN_FAILURE).alias("failures"),
            F.avg(duration_seconds).alias("avg_seconds"),
            F.max(duration_seconds).alias("max_seconds"),
            F.sum(value_if(name == ROWS_LOADED)).alias("rows_loaded"),
            F.max("ts").alias("last_seen"),
        )
    )


def sum_failures_by_period(metrics: DataFrame, period_seconds: int = 300) -> DataFrame:
    """Sum ``failures`` per job and step over tumbling windows of ``ts``. Supports streaming input."""
    return (
        metrics.where(F.col("metric_name").endswith(FAILURE))
        .groupBy(
            "job_name",
            strip_suffix_or_null("metric_name", FAILURE).alias("step"),
            F.window("ts", f"{period_seconds} seconds").alias("period"),
        )
        .agg(F.sum("value").alias("failures"))
        .selectExpr(
            "job_name",
            "step",
            "period.start AS period_start",
            "period.end AS period_end",
            "failures",
        )
    )
