"""Skew-aware window functions.

Non-skewed keys use a regular window. Hot keys that are too large for one task are processed
separately in chunks, and the two results are unioned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.joins import spread_join
from tillhouse.operators.ordering import BLOCK, ROW, ascending, sort_into_blocks
from tillhouse.operators.skew import hot_keys, with_salt_count
from tillhouse.runtime import checkpoint_dataframe, materialize_for_stats

Transform = Callable[[DataFrame], DataFrame]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row numbers.

    Spark applies the limit in each task before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(F.col(output_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group with all its columns; see :func:`top_per_group`."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def with_running_total(
    df: DataFrame, key: str, period_col: str, value_col: str
) -> DataFrame:
    """Add each key's ``running_total`` through the row's period, plus ``key_total`` and ``key_count``.

    Rows in the same period share a running total, and null periods sort last. Use a coarse period
    such as a date: hot keys are pre-aggregated by period, and the window runs over those sums.
    """
    running_window = Window.partitionBy(key).orderBy(*ascending(period_col))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def build_totals(count_expr: Column) -> list[Column]:
        return [
            F.sum(value_col).over(running_window).alias("running_total"),
            F.sum(value_col).over(full_window).alias("key_total"),
            count_expr.over(full_window).alias("key_count"),
        ]

    def apply_by_period(rows: DataFrame) -> DataFrame:
        period_sums = rows.groupBy(key, period_col).agg(
            F.sum(value_col).alias(value_col), F.count(value_col).alias("_n")
        )
        totals = period_sums.select(
            F.struct(key, period_col).alias("_period"), *build_totals(F.sum("_n"))
        )
        keyed_df = rows.withColumn("_period", F.struct(key, period_col))
        joined_df = spread_join(
            keyed_df,
            materialize_for_stats(totals, "period-totals"),
            "_period",
            right_is_unique=True,
        )
        return joined_df.drop("_period")

    return _apply_by_key_skew(
        df,
        key,
        lambda rows: rows.select("*", *build_totals(F.count(value_col))),
        apply_by_period,
    )


def with_neighbours(
    df: DataFrame, key: str, order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add the row number (``position``), lag (``previous``) and lead (``next``) within each key."""

    def apply_window(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumns(
            {
                "position": F.row_number().over(window).cast("bigint"),
                "previous": F.lag(value_col).over(window),
                "next": F.lead(value_col).over(window),
            }
        )

    def apply_by_block(rows: DataFrame) -> DataFrame:
        blocks = sort_into_blocks(rows, [*ascending(key), *order_by])
        windowed_df = checkpoint_dataframe(
            apply_window(blocks, Window.partitionBy(BLOCK, key).orderBy(ROW)).drop(ROW)
        )
        return _merge_block_boundaries(windowed_df, key, value_col)

    key_window = Window.partitionBy(key).orderBy(*order_by)
    return _apply_by_key_skew(
        df, key, lambda rows: apply_window(rows, key_window), apply_by_block
    )


def _merge_block_boundaries(
    windowed_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Offset block-local row numbers and fill in lag and lead values at block boundaries."""
    block_stats = windowed_df.groupBy(BLOCK, key).agg(
        F.count("*").alias("_rows"),
        F.min_by(value_col, "position").alias("_first"),
        F.max_by(value_col, "position").alias("_last"),
    )
    block_window = Window.partitionBy(key).orderBy(BLOCK)
    boundaries = block_stats.select(
        F.struct(BLOCK, key).alias("_part"),
        "_rows",
        (F.sum("_rows").over(block_window) - F.col("_rows")).alias("_rows_before"),
        F.lag("_last").over(block_window).alias("_before"),
        F.lead("_first").over(block_window).alias("_after"),
    )
    position = F.col("position")
    adjusted_cols = {
        "position": F.col("_rows_before") + position,
        "previous": F.when(position == 1, F.col("_before")).otherwise(
            F.col("previous")
        ),
        "next": F.when(position == F.col("_rows"), F.col("_after")).otherwise(
            F.col("next")
        ),
    }
    # Safe to broadcast: at most (blocks + hot keys) rows, each bounded by the shuffle partition count.
    joined_df = windowed_df.join(
        F.broadcast(boundaries), F.struct(BLOCK, key) == F.col("_part")
    )
    return joined_df.withColumns(adjusted_cols).drop(BLOCK, *boundaries.columns)


def _apply_by_key_skew(
    df: DataFrame, key: str, regular_transform: Transform, skewed_transform: Transform
) -> DataFrame:
    hot_keys_df = hot_keys(df, key)
    if hot_keys_df is None:
        return regular_transform(df)
    tagged_df = with_salt_count(df, key, hot_keys_df, "_parts")
    regular_df, skewed_df = (
        tagged_df.where(predicate).drop("_parts")
        for predicate in ("_parts = 1", "_parts > 1")
    )
    return regular_transform(regular_df).unionByName(skewed_transform(skewed_df))
