"""End-to-end data quality job: validate tables, log the results, and write a report and alerts."""

from __future__ import annotations

import json
import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality.assessment import Assessment, assess
from tillhouse.retail.standards import SERVICE_LEVELS, load_tables_with_rules
from tillhouse.runtime import format_run_timestamp, utc_now
from tillhouse.sources.dataset import read_table
from tillhouse.sources.folders import Folder
from tillhouse.sources.parquet_files import publish_all

log = logging.getLogger(__name__)


class QualityRun(NamedTuple):
    """A run's stored summary and alerts, and the path to its JSON report."""

    summary: DataFrame
    alerts: DataFrame
    report_path: str


def assess_retail_tables(
    spark: SparkSession, data_dir: str, now: datetime
) -> Assessment:
    """Check customers, orders and payments in ``data_dir`` against retail rules and service levels."""
    tables = load_tables_with_rules(spark, data_dir, now.date())
    return assess(
        tables, SERVICE_LEVELS, read_table(spark, data_dir, "job_metrics"), now
    )


def publish_assessment(assessment: Assessment, output: str) -> QualityRun:
    """Write timestamped files to ``logs`` and ``reports``, and overwrite ``summary`` and ``alerts``.

    The logs use the format parsed by :mod:`tillhouse.monitoring.logs`.
    """
    spark = assessment.rules.sparkSession
    run_at = utc_now()
    tables = publish_all(
        spark, {"summary": assessment.summary(), "alerts": assessment.alerts()}, output
    )
    report = {
        "run_at": run_at.isoformat(sep=" ", timespec="seconds"),
        "summary": _collect_records(tables["summary"]),
        "rules": _collect_records(assessment.rules),
        "service_levels": _collect_records(assessment.service_levels),
    }
    folder = Folder(spark, output)
    run_timestamp = format_run_timestamp(run_at)
    results = [*report["rules"], *report["service_levels"]]
    for result in results:
        log.log(_get_log_level(result), "%s", _format_result(result))
    failures = [result for result in results if not result["passed"]]
    folder.write_note(f"logs/results_{run_timestamp}.log", _format_log(results, run_at))
    folder.write_note(f"logs/alerts_{run_timestamp}.log", _format_log(failures, run_at))
    path = folder.write_note(
        f"reports/report_{run_timestamp}.json",
        json.dumps(report, indent=2, default=float),
    )
    return QualityRun(tables["summary"], tables["alerts"], path)


def _collect_records(results: DataFrame) -> list[dict]:
    # Safe to collect: these tables have one row per rule, check or table, regardless of data volume.
    return [row.asDict() for row in results.collect()]


def _get_log_level(result: dict) -> int:
    return logging.INFO if result["passed"] else logging.WARNING


def _format_result(result: dict) -> str:
    return " ".join(f"{name}={value}" for name, value in result.items())


def _format_log(results: list[dict], run_at: datetime) -> str:
    timestamp = run_at.isoformat(sep=" ", timespec="milliseconds").replace(".", ",")
    return "".join(
        f"{timestamp} - {logging.getLevelName(_get_log_level(result))} - {_format_result(result)}\n"
        for result in results
    )
