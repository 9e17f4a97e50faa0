"""Primary and foreign key validation, since Parquet tables do not enforce constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_match
from tillhouse.operators.joins import with_match_flag
from tillhouse.runtime import materialize_for_stats

ACCEPTED = "accepted"


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``column`` is null or matches a value in the same column of ``parent``."""

    column: str
    parent: DataFrame
    verdict: str


def with_constraint_status(
    df: DataFrame, primary_key: str, foreign_keys: Sequence[ForeignKey] = ()
) -> DataFrame:
    """Add a ``verdict`` column with each row's first constraint violation, or ``accepted``.

    Primary key violations are ``null_key`` or ``duplicate_key``. All rows sharing a key are flagged,
    since there is no way to tell which is correct. Foreign keys are then checked in the given order.
    """
    duplicate_keys = (
        df.groupBy(primary_key).agg(F.count("*").alias("_rows")).where("_rows > 1")
    )
    duplicate_keys = materialize_for_stats(
        duplicate_keys.select(primary_key), "repeated-keys"
    )
    flagged_df = with_match_flag(df, duplicate_keys, primary_key, "_repeated")
    violations = [
        (F.isnull(primary_key), "null_key"),
        (F.col("_repeated"), "duplicate_key"),
    ]
    for index, key in enumerate(foreign_keys):
        match_col = f"_found_{index}"
        flagged_df = with_match_flag(flagged_df, key.parent, key.column, match_col)
        violations.append((F.isnotnull(key.column) & ~F.col(match_col), key.verdict))
    return flagged_df.select(
        *df.columns, first_match(violations, ACCEPTED).alias("verdict")
    )
