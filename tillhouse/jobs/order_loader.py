"""Upsert order files from a drop folder into the current orders table, with an audit trail."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.changes import upsert_newer
from tillhouse.operators.joins import spread_join
from tillhouse.operators.records import parse_records, find_record_errors
from tillhouse.retail.order_files import (
    CSV_SUFFIX,
    KEYED_ORDER_LAYOUT,
    ORDER_WITH_LINEAGE_SCHEMA,
    skip_header,
    get_current_orders_table,
)
from tillhouse.runtime import tidy_scratch, utc_now, written
from tillhouse.sources.file_sets import FileSet, list_files
from tillhouse.sources.literals import literal_table
from tillhouse.sources.stored_tables import StoredTable
from tillhouse.sources.text_files import read_lines

log = logging.getLogger(__name__)

SUCCESS, FAILED = "SUCCESS", "FAILED"
AUDIT_SCHEMA = (
    "run_no int, file_name string, status string, rows_loaded bigint, bad_lines bigint,"
    " loaded_at timestamp_ntz"
)

_upsert_in_file_order = partial(
    upsert_newer,
    keys=["order_id"],
    version="updated_at",
    batch="file_name",
    place="line_no",
)


@dataclass(frozen=True)
class LoaderConfig:
    """Paths of the drop folder and the raw, orders and audit tables."""

    drop_folder: str
    raw_table: str
    orders_table: str
    audit_table: str

    @classmethod
    def under(cls, drop_folder: str, warehouse: str) -> LoaderConfig:
        """Create a configuration with all tables under ``warehouse``."""
        return cls(
            drop_folder, *(f"{warehouse}/{name}" for name in ("raw", "orders", "audit"))
        )


class OrderLoader:
    """Loads each file once, all or nothing: a single invalid line rejects the whole file.

    Pending files are validated and merged in one batch, with the same result as merging them
    sequentially in name order. The audit is written last and both the raw append and the merge
    are idempotent, so an interrupted run is safe to retry.
    """

    def __init__(self, spark: SparkSession, config: LoaderConfig) -> None:
        self._spark = spark
        self._drop_folder = config.drop_folder
        self.raw = StoredTable(spark, config.raw_table, ORDER_WITH_LINEAGE_SCHEMA)
        self.orders = get_current_orders_table(spark, config.orders_table)
        self.audit = StoredTable(spark, config.audit_table, AUDIT_SCHEMA)

    def waiting_files(self) -> FileSet:
        """Return the files not yet loaded, including those that previously failed."""
        loaded_files = self.audit.read().where(F.col("status") == SUCCESS)
        return list_files(self._spark, self._drop_folder, CSV_SUFFIX).without(
            loaded_files
        )

    def validate(self) -> DataFrame:
        """Return all validation errors in the pending files without loading or auditing them."""
        lines = read_lines(self._spark, self.waiting_files())
        return find_record_errors(skip_header(lines), KEYED_ORDER_LAYOUT)

    @tidy_scratch()
    def run(self) -> DataFrame:
        """Attempt to load every pending file and return this run's audit rows."""
        files = self.waiting_files()
        log.info("%d files are waiting in %s", len(files), self._drop_folder)
        if not files:
            return literal_table(self._spark, [], AUDIT_SCHEMA)
        run_no = len(self.audit.labels()) + 1
        records = skip_header(
            read_lines(
                self._spark, files, partial(parse_records, layout=KEYED_ORDER_LAYOUT)
            )
        )
        file_results = written(self._outcomes(files, records), "file-outcomes")
        failed_files = file_results.where(F.col("status") == FAILED).select("file_name")
        accepted = spread_join(
            records, failed_files, "file_name", "left_anti", right_is_unique=True
        )

        batch = self.raw.append(
            accepted.select(*self.raw.schema.names), f"run-{run_no}"
        )
        self.orders.merge(batch, _upsert_in_file_order)
        audit_cols = {
            "run_no": F.lit(run_no),
            "loaded_at": timestamp_ntz_literal(utc_now()),
        }
        return self.audit.append(file_results.withColumns(audit_cols), f"run-{run_no}")

    def _outcomes(self, files: FileSet, records: DataFrame) -> DataFrame:
        # Union in the file names so that files with no records still get a row.
        validity_flags = records.select("file_name", "is_valid").unionByName(
            files.listing.select("file_name"), allowMissingColumns=True
        )
        bad_lines = F.count_if(~F.col("is_valid"))
        return validity_flags.groupBy("file_name").agg(
            F.when(bad_lines == 0, SUCCESS).otherwise(FAILED).alias("status"),
            F.when(bad_lines == 0, F.count("is_valid"))
            .otherwise(0)
            .alias("rows_loaded"),
            bad_lines.alias("bad_lines"),
        )
