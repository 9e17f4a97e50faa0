"""Load daily order files, appending all rows to a raw table and rows past the watermark to the target."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from itertools import accumulate

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_amount
from tillhouse.operators.joins import spread_join
from tillhouse.sources.csv_files import PLAIN_CSV, CsvFormat
from tillhouse.sources.file_sets import list_files
from tillhouse.sources.literals import literal_table
from tillhouse.sources.stored_tables import StoredTable

log = logging.getLogger(__name__)

# Watermark to use when the target table is empty.
INITIAL_WATERMARK = date(1900, 1, 1)

DAILY_FILE_SCHEMA = "order_id bigint, customer_id bigint, quantity int, price decimal(10,2), order_date date"
TARGET_SCHEMA = "order_id bigint, customer_id bigint, amount decimal(38,2), order_date date, source_file string"


class DailyOrderLoader:
    """Loads files such as ``orders_20250131.csv`` from ``folder`` into tables under ``warehouse``.

    Only rows dated after all rows in earlier files are written to the target, so late-arriving rows
    stay in the raw table. Files are loaded in a single pass, with the same result as loading them
    sequentially in name order. The load history is written last and lets reruns skip loaded files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: str,
        suffix: str = ".csv",
        csv_format: CsvFormat = PLAIN_CSV,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._suffix = suffix
        self._format = csv_format
        self.raw = StoredTable(
            spark, f"{warehouse}/raw", f"{DAILY_FILE_SCHEMA}, source_file string"
        )
        self.target = StoredTable(spark, f"{warehouse}/target", TARGET_SCHEMA)
        self.history = StoredTable(
            spark, f"{warehouse}/history", "file_name string, reached date"
        )

    def load(self, days: Iterable[date] | None = None) -> list[str]:
        """Load unprocessed files, optionally limited to ``days``, and return their names."""
        files = list_files(self._spark, self._folder, self._suffix)
        if days is not None:
            date_strings = F.lit([f"{day:%Y%m%d}" for day in days])
            files = files.where(
                F.arrays_overlap(
                    F.regexp_extract_all("file_name", F.lit("[0-9]+"), 0), date_strings
                )
            )
        history_df = self.history.read()
        files = files.without(history_df)
        log.info("%d daily files to load from %s", len(files), self._folder)
        if not files:
            return []

        run_label = f"run-{len(self.history.labels()) + 1}"
        source_df = self._format.read_tagged(files, DAILY_FILE_SCHEMA, "source_file")
        batch_df = self.raw.append(source_df, run_label)
        # File order only affects each file's cutoff date. With one file per day, this is safe to collect.
        max_dates = dict(
            batch_df.groupBy("source_file").agg(F.max("order_date")).dropna().collect()
        )
        (start_date,) = history_df.agg(
            F.coalesce(F.max("reached"), F.lit(INITIAL_WATERMARK))
        ).first()
        watermarks = list(
            accumulate(
                (max_dates.get(name, start_date) for name in files.names),
                max,
                initial=start_date,
            )
        )

        cutoffs_df = literal_table(
            self._spark, zip(files.names, watermarks), "source_file string, cutoff date"
        )
        new_orders_df = spread_join(
            batch_df, cutoffs_df, "source_file", right_is_unique=True
        ).where("order_date > cutoff")
        output_df = new_orders_df.withColumn("amount", line_amount())
        self.target.append(output_df.select(*self.target.schema.names), run_label)
        loaded_files_df = literal_table(
            self._spark, zip(files.names, watermarks[1:]), self.history.schema
        )
        self.history.append(loaded_files_df, run_label)
        return files.names
