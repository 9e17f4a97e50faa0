"""Stream order files from a landing folder into an append-only log or a table of current orders."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.ordering import ascending, descending
from tillhouse.operators.records import RecordLayout, parse_records
from tillhouse.operators.windows import first_per_group
from tillhouse.retail.order_files import (
    CSV_SUFFIX,
    ORDER_WITH_LINEAGE_SCHEMA,
    QUOTED_ORDER_LAYOUT,
    VERSIONED_ORDER_LAYOUT,
    skip_header,
    get_current_orders_table,
)
from tillhouse.runtime import tidy_scratch
from tillhouse.sources.dataset import LINES_SCHEMA
from tillhouse.sources.stored_tables import StoredTable
from tillhouse.sources.text_files import WatchedFolder
from tillhouse.streaming.runner import batch_label, run_stream

log = logging.getLogger(__name__)


class _OrderFileStream(ABC):
    """Reads each new file once. Invalid lines go to ``rejects``; the rest of the file is still loaded."""

    layout: RecordLayout

    def __init__(self, spark: SparkSession, landing: str, output: str) -> None:
        self._landing = WatchedFolder(spark, landing, CSV_SUFFIX, f"{output}/copies")
        self._output = output
        self.rejects = StoredTable(spark, f"{output}/rejects", LINES_SCHEMA)

    def run(self, every: str | None = None, files_per_batch: int | None = None) -> None:
        """Load the files that are new since the last run; see :func:`run_stream` for ``every``."""
        writer = self._landing.stream(files_per_batch).writeStream.foreachBatch(
            self._load_batch
        )
        run_stream(writer, self._output, every, self._landing.copy_hidden)

    @tidy_scratch()
    def _load_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = self._landing.lines(batch, partial(parse_records, layout=self.layout))
        log.info(
            "batch %d found %d files", batch_id, lines.where("line_no = 1").count()
        )
        records = skip_header(lines)
        self.rejects.append(
            records.where("NOT is_valid").select(*self.rejects.schema.names),
            batch_label(batch_id),
        )
        self._store(
            records.where("is_valid").drop("line", "is_valid", "problem"), batch_id
        )

    @abstractmethod
    def _store(self, records: DataFrame, batch_id: int) -> None:
        """Write a batch's valid records. Must be idempotent, as the batch may be replayed."""


class OrderIngest(_OrderFileStream):
    """Appends every valid record from standard CSV files to ``records``, exactly once."""

    layout = QUOTED_ORDER_LAYOUT

    def __init__(self, spark: SparkSession, landing: str, output: str) -> None:
        super().__init__(spark, landing, output)
        self.records = StoredTable(
            spark, f"{output}/records", ORDER_WITH_LINEAGE_SCHEMA
        )

    def _store(self, records: DataFrame, batch_id: int) -> None:
        self.records.append(records, batch_label(batch_id))


class OrderUpsert(_OrderFileStream):
    """Upserts the latest version of each order into ``orders``.

    Each row stores its source file name and line number as tie-breakers, so the result does not
    depend on the order in which files arrive.
    """

    layout = VERSIONED_ORDER_LAYOUT

    def __init__(self, spark: SparkSession, landing: str, output: str) -> None:
        super().__init__(spark, landing, output)
        self.orders = get_current_orders_table(
            spark, f"{output}/orders", ORDER_WITH_LINEAGE_SCHEMA
        )

    def _store(self, records: DataFrame, batch_id: int) -> None:
        # Clean up before merging so readers of the previous table version have one batch to finish.
        self.orders.drop_own_superseded()
        self.orders.merge(records, _merge_latest_versions)


def _merge_latest_versions(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    sort_order = [*descending("updated_at"), *ascending("file_name", "line_no")]
    return first_per_group(stored.unionByName(arrived), ["order_id"], sort_order)
