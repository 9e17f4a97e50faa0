"""Incrementally load a source table using a stored high watermark.

The source is a DataFrame, so the watermark predicate is pushed down to the database or Parquet
scan. The watermark is committed after the data. If a run fails between the two, the retry starts
from the previous watermark and replaces the rows written by the failed run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.parsing import parse_time
from tillhouse.operators.changes import conform_to_schema
from tillhouse.operators.cleaning import compute_once
from tillhouse.operators.ordering import descending
from tillhouse.operators.windows import first_per_group
from tillhouse.runtime import tidy_scratch, written
from tillhouse.sources.literals import as_schema
from tillhouse.sources.stored_tables import RangePartitionedTable, StateLog, StoredTable


class IncrementalExtract:
    """Appends rows whose ``version`` is strictly greater than the watermark, tagged with the run number.

    Late-arriving rows at or below the watermark are missed; use :class:`IncrementalReplica` to capture them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: str,
        schema: StructType | str,
        version: str,
    ) -> None:
        self._version = version
        self._marks = StateLog(spark, f"{folder}/{table}/marks")
        target_schema = StructType(
            [*as_schema("run_no int, mark_before string"), *as_schema(schema)]
        )
        self.rows = StoredTable(spark, f"{folder}/{table}/rows", target_schema)

    def run(self, source: DataFrame, full: bool = False) -> DataFrame:
        """Load new rows and return the batch. Performs a full load on the first run or if ``full`` is set."""
        state = self._marks.latest() or {"run_no": 0, "mark": None}
        run_no = state["run_no"] + 1
        lower_bound = None if full else state["mark"]
        watermark = F.lit(state["mark"]).cast(source.schema[self._version].dataType)
        changed_df = (
            source
            if lower_bound is None
            else source.where(F.col(self._version) > watermark)
        )
        tagged_df = changed_df.withColumns(
            {"run_no": F.lit(run_no), "mark_before": F.lit(lower_bound)}
        )
        batch = self.rows.append(tagged_df, f"run-{run_no}")
        (new_watermark,) = batch.agg(
            F.greatest(F.max(self._version), watermark).cast("string")
        ).first()
        self._marks.add({"run_no": run_no, "mark": new_watermark})
        return batch


class IncrementalReplica:
    """Maintains the latest source row per integer ``key``, re-reading a lookback window before the watermark.

    ``version`` must be a ``timestamp_ntz`` in ``schema``. The source may store it as a string with the
    given ``precision``; rows whose version cannot be parsed are skipped. ``tie_break`` orders rows
    with the same version, so reprocessing a row is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        version: str,
        look_back: timedelta,
        tie_break: Sequence[Column] = (),
        precision: str = "minute",
        keys_per_partition: int = 10_000_000,
    ) -> None:
        self._key = key
        self._version = version
        self._look_back = look_back
        self._order = [*descending(version), *tie_break]
        self._precision = precision
        self._marks = StateLog(spark, f"{path}/marks")
        self.rows = RangePartitionedTable(
            spark, f"{path}/rows", schema, F.col(key), keys_per_partition
        )

    @tidy_scratch()
    def run(self, source: DataFrame) -> None:
        """Upsert source rows newer than the watermark minus the lookback window, then advance the watermark."""
        state = self._marks.latest()
        watermark = datetime.fromisoformat(state["mark"]) if state else None
        recent_df = self._recent(source, watermark).select(*self.rows.schema.names)
        batch = written(conform_to_schema(recent_df, self.rows.schema), "changed-rows")
        (max_version,) = batch.agg(F.max(self._version)).first()
        if max_version is not None:
            self.rows.merge(batch, self._latest)
            self._marks.add(
                {"mark": max(max_version, watermark or max_version).isoformat()}
            )

    def _recent(self, source: DataFrame, watermark: datetime | None) -> DataFrame:
        version = F.col(self._version)
        lower_bound = watermark and watermark - self._look_back
        if isinstance(source.schema[self._version].dataType, StringType):
            if lower_bound:
                # These strings sort chronologically, so filter before parsing to allow predicate pushdown.
                source = source.where(version >= lower_bound.date().isoformat())
            source = compute_once(
                source, self._version, parse_time(version, self._precision)
            )
        return source.where(
            version > timestamp_ntz_literal(lower_bound)
            if lower_bound
            else version.isNotNull()
        )

    def _latest(self, existing_df: DataFrame, batch: DataFrame) -> DataFrame:
        return first_per_group(existing_df.unionByName(batch), [self._key], self._order)
