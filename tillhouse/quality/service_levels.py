"""Table SLA checks for freshness, rule pass rate, volume and load latency."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    SECONDS_PER_HOUR,
    seconds_between,
    timestamp_ntz_literal,
)
from tillhouse.functions.numbers import percentage
from tillhouse.monitoring.metrics import DURATION, SUCCESS
from tillhouse.operators.sets import union_with_source
from tillhouse.sources.literals import literal_table

LOAD_STEP = "load"


class ServiceLevel(NamedTuple):
    """Inclusive SLA thresholds for one table."""

    max_age_hours: int
    min_pass_rate: int
    max_rows: int
    max_load_seconds: int
    min_rows: int = 1


def check_service_levels(
    slas: Mapping[str, ServiceLevel],
    tables: Mapping[str, DataFrame],
    rule_results: DataFrame,
    metrics: DataFrame,
    now: datetime,
) -> DataFrame:
    """Run four checks per table: ``freshness``, ``pass_rate``, ``volume`` and ``latency``.

    Load metrics come from the job in ``metrics`` with the same name as the table. A check with a
    missing metric fails with a null ``observed`` value. A table without rules has a pass rate of 0.
    """
    schema = ", ".join(
        ["table_name string", *(f"{name} bigint" for name in ServiceLevel._fields)]
    )
    sla_df = literal_table(
        metrics.sparkSession, [(name, *sla) for name, sla in slas.items()], schema
    )
    row_counts = {name: tables[name].agg(F.count("*").alias("rows")) for name in slas}
    pass_rates = rule_results.groupBy("table_name").agg(
        F.count_if("passed").alias("rules_passed"), F.count("*").alias("rules")
    )
    # Each DataFrame has one row per table, so it is safe to broadcast.
    for stats_df in (
        union_with_source(row_counts, "table_name"),
        pass_rates,
        _get_latest_loads(metrics, slas),
    ):
        sla_df = sla_df.join(F.broadcast(stats_df), "table_name", "left")

    age_hours = (
        seconds_between("loaded_at", timestamp_ntz_literal(now)).cast("double")
        / SECONDS_PER_HOUR
    )
    pass_rate = percentage("rules_passed", "rules", 0)
    row_count = F.col("rows")
    load_seconds = F.col("load_seconds")
    checks = F.array(
        _build_check_result(
            "freshness", age_hours, "max_age_hours", age_hours <= F.col("max_age_hours")
        ),
        _build_check_result(
            "pass_rate", pass_rate, "min_pass_rate", pass_rate >= F.col("min_pass_rate")
        ),
        _build_check_result(
            "volume",
            row_count,
            "max_rows",
            row_count.between(F.col("min_rows"), F.col("max_rows")),
        ),
        _build_check_result(
            "latency",
            load_seconds,
            "max_load_seconds",
            load_seconds <= F.col("max_load_seconds"),
        ),
    )
    return sla_df.select("table_name", F.inline(checks))


def _get_latest_loads(
    metrics: DataFrame, slas: Mapping[str, ServiceLevel]
) -> DataFrame:
    metric_name = F.col("metric_name")
    success_metric = LOAD_STEP + SUCCESS
    duration_metric = LOAD_STEP + DURATION
    return (
        metrics.where(
            F.col("job_name").isin(*slas)
            & metric_name.isin(success_metric, duration_metric)
        )
        .groupBy(F.col("job_name").alias("table_name"))
        .agg(
            F.max(F.when(metric_name == success_metric, F.col("ts"))).alias(
                "loaded_at"
            ),
            F.max(F.when(metric_name == duration_metric, F.struct("ts", "value")))[
                "value"
            ].alias("load_seconds"),
        )
    )


def _build_check_result(
    name: str, observed: Column, threshold_column: str, passed: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        observed.cast("double").alias("observed"),
        F.col(threshold_column).alias("threshold"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )
