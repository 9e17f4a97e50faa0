"""Global row numbering, ranking and gap filling without a single-partition window.

Each operation splits the sorted table into blocks, at most one per shuffle partition, and processes
the blocks in parallel. State that crosses block boundaries comes from a summary with one row per
block. Tied rows can span blocks, so a hot value cannot overload a single block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column, quoted
from tillhouse.runtime import (
    checkpoint_dataframe,
    materialize_for_stats,
    get_shuffle_partitions,
)

BLOCK, ROW = "_block", "_row"

# The lower 33 bits of monotonically_increasing_id hold the row number within a partition.
_ROW_MASK = 2**33 - 1


def ascending(*columns: ColumnOrName) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [as_column(column).asc_nulls_last() for column in columns]


def descending(*columns: ColumnOrName) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [as_column(column).desc_nulls_last() for column in columns]


def sort_evenly(
    df: DataFrame, order_by: Sequence[Column], num_partitions: int | None = None
) -> DataFrame:
    """Sort like ``orderBy``, but distribute tied rows across partitions to avoid skew."""
    # Use the source partition ID as a tiebreaker so that equal rows can span several ranges.
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        num_partitions or get_shuffle_partitions(df.sparkSession), *order_by, "_origin"
    )
    return partitioned_df.drop("_origin").sortWithinPartitions(*order_by)


def _sort_with_row_ids(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_MASK) + 1
    return sort_evenly(df, order_by).withColumns(
        {BLOCK: F.spark_partition_id(), ROW: row_number}
    )


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a ``BLOCK`` ID and a ``ROW`` number within the block, partitioned for per-block windows.

    Range boundaries vary between executions, so checkpoint any result that is read more than once.
    """
    return _sort_with_row_ids(df, order_by).repartitionById(
        get_shuffle_partitions(df.sparkSession), BLOCK
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Add a global 1-based row number in the given order. Output partitions follow the same order."""
    sorted_df = checkpoint_dataframe(_sort_with_row_ids(df, order_by))
    block_sizes = dict(sorted_df.groupBy(BLOCK).count().collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=0,
    )
    block_offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col(BLOCK)
    ]
    return sorted_df.select(
        (block_offset + F.col(ROW)).alias(name), *map(quoted, df.columns)
    )


def with_ranks(
    df: DataFrame,
    value_col: str,
    scopes: Mapping[str, Sequence[str]],
    tiebreakers: Sequence[Column] = (),
    largest_first: bool = True,
) -> DataFrame:
    """Rank rows by ``value_col``, nulls last, within multiple scopes using a single sort.

    ``scopes`` maps a name to its grouping columns (empty for a global ranking). Each scope adds
    ``<name>_position`` (ties ordered by ``tiebreakers``), ``<name>_rank`` and ``<name>_dense_rank``.
    """
    value_order = descending(value_col) if largest_first else ascending(value_col)
    block_window = Window.partitionBy(BLOCK).orderBy(*value_order)
    sorted_df = sort_into_blocks(df, [*value_order, *tiebreakers]).withColumns(
        {
            "_rank": F.rank().over(block_window),
            "_value_no": F.dense_rank().over(block_window),
        }
    )
    for scope, group_cols in scopes.items():
        sorted_df = sorted_df.withColumns(
            dict(zip(_rank_names(scope), _ranks_in_block(group_cols)))
        )
    local_ranks = ranked_df = checkpoint_dataframe(
        sorted_df.drop(ROW, "_rank", "_value_no")
    )
    for scope, group_cols in scopes.items():
        offsets = _compute_rank_offsets(local_ranks, value_col, scope, group_cols)
        # Without grouping columns there is exactly one row per block, so broadcasting is safe.
        offsets = (
            materialize_for_stats(offsets, "rank-carry")
            if group_cols
            else F.broadcast(offsets)
        )
        position, rank, dense_rank = map(F.col, _rank_names(scope))
        global_ranks = (
            F.col("_rows_before") + position,
            F.when(rank == 1, F.col("_first_rank")).otherwise(
                F.col("_rows_before") + rank
            ),
            F.col("_values_before") + dense_rank,
        )
        joined_df = ranked_df.join(
            offsets, F.struct(BLOCK, *group_cols) == F.col("_part")
        )
        ranked_df = joined_df.withColumns(
            dict(zip(_rank_names(scope), global_ranks))
        ).drop(*offsets.columns)
    return ranked_df.drop(BLOCK)


def _rank_names(scope: str) -> list[str]:
    return [f"{scope}_{suffix}" for suffix in ("position", "rank", "dense_rank")]


def _ranks_in_block(group_cols: Sequence[str]) -> list[Column]:
    if not group_cols:
        return [F.col(ROW), F.col("_rank"), F.col("_value_no")]
    # These two integer columns give the same order as the sort keys and are much cheaper to compare.
    value_window = Window.partitionBy(BLOCK, *group_cols).orderBy("_value_no")
    row_window = value_window.orderBy("_value_no", ROW)
    return [
        F.row_number().over(row_window),
        F.rank().over(value_window),
        F.dense_rank().over(value_window),
    ]


def _compute_rank_offsets(
    local_ranks: DataFrame, value_col: str, scope: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the preceding row and distinct value counts, and the starting rank, per block and group."""
    _, rank_col, dense_rank_col = _rank_names(scope)
    block_stats = local_ranks.groupBy(BLOCK, *group_cols).agg(
        F.count("*").alias("_rows"),
        F.max(dense_rank_col).alias("_values"),
        F.max(rank_col).alias("_last_rank"),
        F.min_by(value_col, rank_col).alias("_first"),
        F.max_by(value_col, rank_col).alias("_last"),
    )
    group_window = Window.partitionBy(*group_cols).orderBy(BLOCK)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    continues_tie = F.lag(BLOCK).over(group_window).isNotNull() & F.col(
        "_first"
    ).eqNullSafe(F.lag("_last").over(group_window))
    block_stats = block_stats.withColumns(
        {
            "_tied": continues_tie.cast("int"),
            "_rows_before": F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0)),
        }
    )
    new_value_count = F.col("_values") - F.col("_tied")
    last_new_rank = F.when(
        new_value_count > 0, F.col("_rows_before") + F.col("_last_rank")
    )
    return block_stats.select(
        F.struct(BLOCK, *group_cols).alias("_part"),
        "_rows_before",
        (F.sum(new_value_count).over(group_window) - F.col("_values")).alias(
            "_values_before"
        ),
        F.when(F.col("_tied") == 1, F.max(last_new_rank).over(preceding_window))
        .otherwise(F.col("_rows_before") + 1)
        .alias("_first_rank"),
    )


def fill_gaps(
    df: DataFrame,
    column: str,
    order_by: Sequence[Column],
    ffill_col: str,
    bfill_col: str,
) -> DataFrame:
    """Add forward-filled and backward-filled copies of ``column``."""
    block_window = Window.partitionBy(BLOCK).orderBy(ROW)
    filled_df = checkpoint_dataframe(
        sort_into_blocks(df, order_by).withColumns(
            {
                ffill_col: F.coalesce(
                    column, _nearest_non_null("lag", column).over(block_window)
                ),
                bfill_col: F.coalesce(
                    column, _nearest_non_null("lead", column).over(block_window)
                ),
            }
        )
    )
    boundary_values = filled_df.groupBy(BLOCK).agg(
        F.max_by(ffill_col, ROW).alias("_last"),
        F.min_by(bfill_col, ROW).alias("_first"),
    )
    global_window = Window.orderBy(BLOCK)
    block_fill_values = boundary_values.select(
        BLOCK,
        _nearest_non_null("lag", "_last").over(global_window).alias("_before"),
        _nearest_non_null("lead", "_first").over(global_window).alias("_after"),
    )
    return filled_df.join(F.broadcast(block_fill_values), BLOCK).select(
        *map(quoted, df.columns),
        F.coalesce(ffill_col, "_before").alias(ffill_col),
        F.coalesce(bfill_col, "_after").alias(bfill_col),
    )


def _nearest_non_null(window_function: str, column: str) -> Column:
    return F.expr(f"{window_function}({quoted(column)}) IGNORE NULLS")


def top(
    df: DataFrame, order_by: Sequence[Column], limit: int, name: str = "position"
) -> DataFrame:
    """Return the first ``limit`` rows with their position. Each task emits only its local top-k."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias(name), "*")


def page(
    df: DataFrame,
    order_by: Sequence[Column],
    offset: int,
    limit: int,
    top_k_threshold: int = 1000,
) -> DataFrame:
    """Return rows ``offset + 1`` through ``offset + limit`` with their ``position``.

    Pages ending within ``top_k_threshold`` rows use a top-k query; deeper pages number all rows.
    """
    end = offset + limit
    numbered_df = (
        top(df, order_by, end)
        if end <= top_k_threshold
        else with_position(df, order_by)
    )
    position = F.col("position").cast("bigint")
    return numbered_df.where(position.between(offset + 1, end)).withColumn(
        "position", position
    )
