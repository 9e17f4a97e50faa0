"""Copy staged files into a typed table using a named file format, with configurable error handling."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.joins import spread_join
from tillhouse.operators.records import RecordLayout, parse_records
from tillhouse.retail.order_files import (
    CSV_SUFFIX,
    ORDER_LAYOUT,
    ORDER_SCHEMA,
    QUOTED_ORDER_LAYOUT,
)
from tillhouse.runtime import run_concurrently, tidy_scratch, utc_now
from tillhouse.sources.file_sets import list_files
from tillhouse.sources.stored_tables import StoredTable
from tillhouse.sources.text_files import read_lines

log = logging.getLogger(__name__)

ON_ERROR_MODES = ("abort", "skip_file", "continue")
REPORT_SCHEMA = "file_name string, loaded boolean, rows_loaded bigint, misfits bigint"


@dataclass(frozen=True)
class FileFormat:
    """The record layout, target schema, header line count and suffix of the files to load."""

    layout: RecordLayout
    schema: str
    header_lines: int = 1
    suffix: str = CSV_SUFFIX


FORMATS = {
    "order_csv": FileFormat(ORDER_LAYOUT, ORDER_SCHEMA),
    "quoted_order_csv": FileFormat(QUOTED_ORDER_LAYOUT, ORDER_SCHEMA),
}


class CopyAbortedError(RuntimeError):
    """Raised when a copy in ``abort`` mode finds invalid records. No rows are loaded."""


class TypedTable:
    """A table under ``path``: ``rows``, load ``history``, rejected records (``misfits``) and ``reports``."""

    def __init__(self, spark: SparkSession, path: str, format_name: str) -> None:
        self._spark = spark
        self._format = FORMATS[format_name]
        self.reports = StoredTable(spark, f"{path}/reports", REPORT_SCHEMA)
        self.rows = StoredTable(
            spark, f"{path}/rows", f"file_name string, {self._format.schema}"
        )
        self.history = StoredTable(
            spark, f"{path}/history", f"{REPORT_SCHEMA}, loaded_at timestamp_ntz"
        )
        self.misfits = StoredTable(
            spark,
            f"{path}/misfits",
            "file_name string, line_no bigint, line string, problem string",
        )

    @tidy_scratch()
    def copy_from(self, stage: str, on_error: str = "abort") -> DataFrame:
        """Load the files in ``stage`` that are not in the load history, and return a per-file report.

        On an invalid record, ``abort`` loads nothing and raises :class:`CopyAbortedError`, ``skip_file``
        skips the file, and ``continue`` skips only the record. A file that failed to load entirely is
        retried by the next copy, which replaces its stored rejected records. The history is
        written last, so an interrupted copy is safe to retry.
        """
        if on_error not in ON_ERROR_MODES:
            raise ValueError(
                f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}"
            )
        files = list_files(self._spark, stage, self._format.suffix).without(
            self.history.read()
        )
        lines = read_lines(
            self._spark, files, partial(parse_records, layout=self._format.layout)
        )
        records = lines.where(F.col("line_no") > self._format.header_lines)
        report = self.reports.append(_outcomes(files.as_table(), records, on_error))
        files_loaded, invalid_count = report.agg(
            F.count_if("loaded"), F.coalesce(F.sum("misfits"), F.lit(0))
        ).first()
        log.info(
            "%d of %d files load from %s; %d records do not fit",
            files_loaded,
            len(files),
            stage,
            invalid_count,
        )

        records_with_status = spread_join(
            records, report, "file_name", right_is_unique=True
        )
        label = f"copy-{len(self.history.labels()) + 1}"

        def append_records(table: StoredTable, condition: str, label: str) -> None:
            table.append(
                records_with_status.where(condition).select(*table.schema.names), label
            )

        writes = [
            partial(
                append_records, self.misfits, "NOT loaded AND NOT is_valid", "waiting"
            )
        ]
        if files_loaded:
            writes.append(
                partial(append_records, self.misfits, "loaded AND NOT is_valid", label)
            )
            writes.append(
                partial(append_records, self.rows, "loaded AND is_valid", label)
            )
        run_concurrently(self._spark, *writes)
        if files_loaded:
            self.history.append(
                report.where("loaded").withColumn(
                    "loaded_at", timestamp_ntz_literal(utc_now())
                ),
                label,
            )
        elif invalid_count and on_error == "abort":
            raise CopyAbortedError(f"{invalid_count} records under {stage} do not fit")
        return report


def _outcomes(file_names: DataFrame, records: DataFrame, on_error: str) -> DataFrame:
    # Union in the file names so that files with no records still get a row.
    validity_flags = records.select("file_name", "is_valid").unionByName(
        file_names, allowMissingColumns=True
    )
    counts = validity_flags.groupBy("file_name").agg(
        F.count_if("is_valid").alias("fits"),
        F.count_if(~F.col("is_valid")).alias("misfits"),
    )
    should_load = F.col("misfits") == 0
    if on_error == "continue":
        should_load |= F.col("fits") > 0
    elif on_error == "abort":
        should_load = F.lit(records.where("NOT is_valid").isEmpty())
    rows_loaded = F.when(should_load, F.col("fits")).otherwise(0)
    return counts.select(
        "file_name",
        should_load.alias("loaded"),
        rows_loaded.alias("rows_loaded"),
        "misfits",
    )
