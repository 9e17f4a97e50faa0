"""Raise alarms for failing job steps from a stream of job metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import ntz_to_timestamp, timestamp_to_ntz
from tillhouse.monitoring.metrics import sum_failures_by_period
from tillhouse.runtime import tidy_scratch, written
from tillhouse.sources.stored_tables import RangePartitionedTable
from tillhouse.streaming.runner import run_stream

PERIOD_SCHEMA = (
    "job_name string, step string, period_start timestamp_ntz, period_end timestamp_ntz,"
    " failures double"
)
_PERIOD_KEY = ["job_name", "step", "period_start"]


class FailureAlarms:
    """Upserts the failure total for each job step and period whenever a micro-batch changes it.

    The table is partitioned by day, so a batch rewrites only the affected days. By default late data
    is always counted, and the state holds one sum per period in which a step reported failures. With
    a ``horizon`` (watermark delay) such as ``3 days``, older periods are finalized and evicted from state.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        period_seconds: int = 300,
        threshold: float = 1.0,
        horizon: str | None = None,
    ) -> None:
        self._output = output
        self._period_seconds = period_seconds
        self._threshold = threshold
        self._horizon = horizon
        epoch_day = F.unix_date(F.to_date("period_start"))
        self._periods = RangePartitionedTable(
            spark, f"{output}/periods", PERIOD_SCHEMA, epoch_day, span=1
        )

    def run(self, metrics: DataFrame, every: str | None = None) -> None:
        """Process a stream of job metrics, resuming from the checkpointed totals."""
        if self._horizon is None:
            failure_totals = sum_failures_by_period(metrics, self._period_seconds)
        else:
            watermarked = metrics.withColumn(
                "ts", ntz_to_timestamp("ts")
            ).withWatermark("ts", self._horizon)
            ntz_bounds = {
                name: timestamp_to_ntz(name) for name in ("period_start", "period_end")
            }
            failure_totals = sum_failures_by_period(
                watermarked, self._period_seconds
            ).withColumns(ntz_bounds)
        run_stream(
            failure_totals.writeStream.outputMode("update").foreachBatch(self._store),
            self._output,
            every,
        )

    def alarms(self) -> DataFrame:
        """Return the periods whose failure total has reached the threshold so far."""
        return self._periods.read().where(F.col("failures") >= self._threshold)

    @tidy_scratch()
    def _store(self, changed: DataFrame, _batch_id: int) -> None:
        self._periods.merge(written(changed, "changed-periods"), _upsert_periods)


def _upsert_periods(stored: DataFrame, changed: DataFrame) -> DataFrame:
    return stored.join(changed, _PERIOD_KEY, "left_anti").unionByName(changed)
