"""Validate rows and route failures to a dead-letter table as error messages."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.monitoring.errors import DEFAULT_SEVERITY, message_body
from tillhouse.quality.rules import Rule
from tillhouse.quality.suite import with_failed_columns
from tillhouse.runtime import cached, utc_now
from tillhouse.sources.parquet_files import publish_all

ERROR_TYPE = "ValidationError"


class ValidationResult(NamedTuple):
    """The clean and dead-letter output tables. Each input row appears in exactly one of them."""

    clean: DataFrame
    dead_letters: DataFrame


def route_dead_letters(
    df: DataFrame, rules: Sequence[Rule], source: str, output: str
) -> ValidationResult:
    """Validate ``df`` and overwrite the ``clean`` and ``dead_letters`` tables under ``output``.

    Each dead letter contains the invalid ``row``, its ``failed_columns`` and the JSON message ``body``.
    Message IDs hash the source and row, so they are stable across reruns and a queue can deduplicate on them.
    """
    is_valid = F.size("failed_columns") == 0
    with cached(with_failed_columns(df, rules)) as validated_df:
        invalid_df = validated_df.where(~is_valid).select(
            F.struct(*df.columns).alias("row"), "failed_columns"
        )
        tables = {
            "clean": validated_df.where(is_valid).drop("failed_columns"),
            "dead_letters": _build_dead_letter_messages(invalid_df, source),
        }
        return ValidationResult(**publish_all(df.sparkSession, tables, output))


def _build_dead_letter_messages(invalid_df: DataFrame, source: str) -> DataFrame:
    errors_df = invalid_df.withColumns(
        {
            "message_id": F.sha2(F.concat(F.lit(source), F.to_json("row")), 256),
            "ts": timestamp_ntz_literal(utc_now()),
            "severity": F.lit(DEFAULT_SEVERITY),
            "source": F.lit(source),
            "error_type": F.lit(ERROR_TYPE),
            "error_message": F.concat(
                F.lit("invalid "), F.array_join("failed_columns", ", ")
            ),
        }
    )
    return errors_df.withColumn("body", message_body(F.col("row")))
