"""Write plain Parquet directories that any tool can read."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import rename_all
from tillhouse.runtime import run_concurrently
from tillhouse.sources.folders import Folder, create_safe_writer, escape_glob_path

_OUTCOME_IF_EXISTS = {
    "error": "refused",
    "ignore": "skipped",
    "append": "appended",
    "overwrite": "replaced",
}


class SaveResult(NamedTuple):
    """The outcome of a write and the table's resulting row count."""

    save_mode: str
    outcome: str
    rows_written: int
    table_rows: int


def publish(rows: DataFrame, path: str, folder_per: str | None = None) -> DataFrame:
    """Write rows as Parquet, overwriting any previous output, and read them back.

    ``folder_per`` names the partition column. Each value, including null, gets a ``column=value``
    directory, which enables partition pruning. Rows are rebalanced first, so that a rare value
    does not produce many small files and a skewed value is not written by a single task.
    """
    if folder_per is None:
        create_safe_writer(rows, path).parquet(path)
    else:
        create_safe_writer(rows.hint("rebalance", folder_per), path).parquet(
            path, partitionBy=folder_per
        )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(escape_glob_path(path))
        .select(*rows.columns)
    )


def publish_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Publish independent tables concurrently, each to ``<folder>/<name>``."""
    write_fns = (
        partial(publish, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_fns)))


def save_to_warehouse(rows: DataFrame, path: str, mode: str = "append") -> str:
    """Write rows with uppercase column names, creating the table if needed, and return the outcome.

    If the table exists, ``mode`` applies: ``append``, ``overwrite``, ``ignore`` or ``error``. The last
    two leave the table unchanged, and ``error`` returns ``"refused"`` instead of raising.
    """
    if mode not in _OUTCOME_IF_EXISTS:
        raise ValueError(
            f"mode must be one of {sorted(_OUTCOME_IF_EXISTS)}, not {mode!r}"
        )
    outcome = (
        _OUTCOME_IF_EXISTS[mode]
        if Folder(rows.sparkSession, path).exists()
        else "created"
    )
    if outcome not in ("refused", "skipped"):
        create_safe_writer(rename_all(rows, str.upper), path, mode).parquet(path)
    return outcome


def save_and_count(rows: DataFrame, path: str, mode: str = "append") -> SaveResult:
    """Call :func:`save_to_warehouse`, counting the table's rows before and after to report rows written."""
    spark = rows.sparkSession

    def count_table_rows() -> int:
        return spark.read.schema(rows.schema).parquet(escape_glob_path(path)).count()

    retained_count = (
        count_table_rows()
        if mode != "overwrite" and Folder(spark, path).exists()
        else 0
    )
    outcome = save_to_warehouse(rows, path, mode)
    total_count = count_table_rows()
    return SaveResult(mode, outcome, total_count - retained_count, total_count)
