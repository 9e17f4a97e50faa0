"""Load sales exports from the landing folder into the processed zone and the sales table."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.headers import split_lines
from tillhouse.retail.sales_exports import clean_sales, parse_sales
from tillhouse.runtime import cached, format_run_timestamp, tidy_scratch, utc_now
from tillhouse.sources.file_sets import list_files
from tillhouse.sources.parquet_files import publish, save_to_warehouse
from tillhouse.sources.text_files import read_lines

log = logging.getLogger(__name__)


class LandingResult(NamedTuple):
    """The sales loaded by a run, with counts of rows read, dropped for invalid dates and kept."""

    run_id: str
    sales: DataFrame
    rows_read: int
    bad_dates: int
    rows_kept: int


def read_sales_exports(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Parse every ``.csv`` file under a folder into typed records tagged with their source file."""
    files = list_files(spark, raw_folder, ".csv")
    if not files:
        raise FileNotFoundError(f"there is no .csv file under {raw_folder}")
    return parse_sales(
        read_lines(spark, files, split_lines).where(F.col("fields") != F.lit([""]))
    )


@tidy_scratch()
def load_landing_sales(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    table: str,
    warehouse: str | None = None,
    across_files: bool = False,
) -> LandingResult:
    """Clean all sales exports, write them to a ``run_id`` partition and append them to a sales table.

    The table is stored at ``<warehouse>/<table>``; ``warehouse`` defaults to ``spark.sql.warehouse.dir``.
    """
    warehouse = warehouse or spark.conf.get("spark.sql.warehouse.dir")
    started_at = utc_now()
    run_id = format_run_timestamp(started_at)
    with cached(read_sales_exports(spark, raw_folder)) as records:
        rows_read, bad_dates = records.agg(
            F.count("*"), F.count_if(F.isnull("order_date"))
        ).first()
        cleaned = clean_sales(records, across_files)
        timestamped = cleaned.withColumn("loaded_at", timestamp_ntz_literal(started_at))
        processed = publish(timestamped, f"{processed_folder}/run_id={run_id}")
    sales = processed.select(
        *cleaned.columns, F.lit(run_id).alias("run_id"), "loaded_at"
    )
    save_to_warehouse(sales, f"{warehouse}/{table}", "append")
    rows_kept = processed.count()
    log.info(
        "run %s read %d rows, dropped %d for bad dates, kept %d",
        run_id,
        rows_read,
        bad_dates,
        rows_kept,
    )
    return LandingResult(run_id, sales, rows_read, bad_dates, rows_kept)
