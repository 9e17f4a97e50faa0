"""Flatten hourly forecasts from parallel arrays and export them as CSV, with run monitoring."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.numbers import is_number
from tillhouse.monitoring.metrics import ROWS_LOADED
from tillhouse.monitoring.run_monitor import RunMonitor
from tillhouse.operators.documents import explode_with_position
from tillhouse.runtime import utc_now, written
from tillhouse.sources.csv_files import FREE_TEXT_CSV
from tillhouse.sources.parquet_files import publish

JOB_NAME = "weather_hourly"
MAX_ATTEMPTS = 3

# Maps each array field in the payload to its output column.
HOURLY_COLUMNS = {
    "time": "time",
    "temperature_2m": "temp_c",
    "relative_humidity_2m": "humidity_pct",
    "wind_speed_10m": "wind_kmh",
}


def is_well_formed() -> Column:
    """Check that all hourly arrays are present and equal in length; ``arrays_zip`` pads shorter ones."""
    first_size, *other_sizes = (
        F.array_size(F.col("hourly")[name]) for name in HOURLY_COLUMNS
    )
    return first_size.isNotNull() & (
        F.array(*other_sizes) == F.array_repeat(first_size, len(other_sizes))
    )


def hourly_rows(payloads: DataFrame, run_at: datetime) -> DataFrame:
    """Explode well-formed payloads into one row per hour, dropping hours without a temperature."""
    arrays = (
        F.col("hourly")[name].alias(column) for name, column in HOURLY_COLUMNS.items()
    )
    zipped = payloads.where(is_well_formed()).select(
        "payload_id", F.arrays_zip(*arrays).alias("hours")
    )
    exploded = explode_with_position(zipped, "hours", "position", "hour")
    hourly = exploded.select(
        "payload_id",
        "position",
        "hour.*",
        timestamp_ntz_literal(run_at).alias("run_at"),
    )
    return hourly.where(is_number("temp_c"))


def publish_weather(
    spark: SparkSession,
    extract_fn: Callable[[], DataFrame],
    output: str,
    pause_seconds: float = 2.0,
) -> DataFrame:
    """Overwrite ``hourly`` and ``rejected_payloads`` under ``output``, and return the published rows.

    Extract and load each get up to three attempts. Metrics and a notification are written to ``monitoring``.
    """
    with RunMonitor(spark, JOB_NAME, f"{output}/monitoring") as run:
        payloads = run.step(
            "extract",
            lambda: written(extract_fn(), "payloads"),
            MAX_ATTEMPTS,
            pause_seconds,
        )
        hourly = run.step("transform", lambda: _transform(payloads, output))
        run.step(
            "load",
            lambda: FREE_TEXT_CSV.write(hourly, f"{output}/hourly"),
            MAX_ATTEMPTS,
            pause_seconds,
        )
        run.record(ROWS_LOADED, hourly.count())
    return hourly


def _transform(payloads: DataFrame, output: str) -> DataFrame:
    publish(payloads.where(~is_well_formed()), f"{output}/rejected_payloads")
    return written(hourly_rows(payloads, utc_now()), "hourly-rows")
