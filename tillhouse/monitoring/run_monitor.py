"""Job run monitoring: step timing, retries with exponential backoff and outcome notifications."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from types import TracebackType
from typing import TypeVar

from pyspark.sql import SparkSession

from tillhouse.monitoring.metrics import (
    DURATION,
    FAILURE,
    RUN_FAILURE,
    RUN_SUCCESS,
    SUCCESS,
)
from tillhouse.runtime import format_run_timestamp, utc_now
from tillhouse.sources.dataset import SCHEMAS
from tillhouse.sources.folders import Folder
from tillhouse.sources.literals import literal_table
from tillhouse.sources.stored_tables import StoredTable

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def metrics_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the metrics table for all runs recorded in ``folder``, using the ``job_metrics`` schema."""
    return StoredTable(spark, f"{folder}/metrics", SCHEMAS["job_metrics"])


class RunMonitor:
    """Context manager for one job run. On exit, it writes the metrics and a notification to ``folder``.

    Exceptions are recorded and then propagated, never swallowed.
    """

    def __init__(self, spark: SparkSession, job_name: str, folder: str) -> None:
        self._spark = spark
        self._job_name = job_name
        self._folder = folder
        self._points: list[tuple] = []

    def __enter__(self) -> RunMonitor:
        return self

    def record(self, metric_name: str, value: float, unit: str = "Count") -> None:
        """Record one metric data point."""
        self._points.append(
            (self._job_name, metric_name, float(value), unit, utc_now())
        )

    def step(
        self,
        name: str,
        action: Callable[[], Result],
        max_attempts: int = 1,
        backoff_seconds: float = 1.0,
    ) -> Result:
        """Run a step and record its success and duration, or its failure once all attempts are exhausted."""
        start_time = time.monotonic()
        try:
            result = _retry(name, action, max_attempts, backoff_seconds)
        except Exception:
            self.record(name + FAILURE, 1)
            raise
        self.record(name + SUCCESS, 1)
        self.record(name + DURATION, time.monotonic() - start_time, "Seconds")
        return result

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self.record(RUN_SUCCESS if error is None else RUN_FAILURE, 1)
        ended_at = utc_now()
        notification = {
            "job_name": self._job_name,
            "outcome": "success" if error is None else "failure",
            "ended_at": ended_at.isoformat(),
            "error": None if error is None else str(error),
            "metrics": {name: value for _, name, value, _, _ in self._points},
        }
        notification_folder = Folder(self._spark, f"{self._folder}/notices")
        notification_folder.write_note(
            f"{format_run_timestamp(ended_at)}.json", json.dumps(notification, indent=2)
        )
        table = metrics_table(self._spark, self._folder)
        table.append(
            literal_table(
                self._spark, [(*p, ended_at) for p in self._points], table.schema
            )
        )


def _retry(
    name: str, action: Callable[[], Result], max_attempts: int, backoff_seconds: float
) -> Result:
    for attempt in range(1, max_attempts):
        try:
            return action()
        except Exception as error:
            log.warning(
                "%s failed at try %d of %d: %s", name, attempt, max_attempts, error
            )
            time.sleep(backoff_seconds * 2 ** (attempt - 1))
    return action()
