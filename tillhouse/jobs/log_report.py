"""Count application log entries by level."""

from __future__ import annotations

import logging
import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.monitoring.logs import count_entries_by_level
from tillhouse.runtime import written

log = logging.getLogger(__name__)


class LogReport(NamedTuple):
    """Entry counts for the five log levels, and the time taken to compute them."""

    levels: DataFrame
    elapsed_seconds: float


def summarise_logs(spark: SparkSession, path: str) -> LogReport:
    """Count entries by level in a log file or all files under a folder, plain or compressed."""
    start_time = time.monotonic()
    lines = spark.read.text(path, recursiveFileLookup=True).toDF("line")
    level_counts = written(count_entries_by_level(lines), "log-levels")
    elapsed = time.monotonic() - start_time
    log.info("analysed %s in %.2f seconds", path, elapsed)
    return LogReport(level_counts, elapsed)
