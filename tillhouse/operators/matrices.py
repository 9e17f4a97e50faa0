"""Matrix operations on numeric array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arrays import filter_valid_numbers, reshape, array_sum
from tillhouse.functions.numbers import is_number
from tillhouse.operators.sets import union_with_source


def axis_totals(df: DataFrame, index_col: str, array_col: str) -> DataFrame:
    """Compute count, sum, min and max by row, by column and overall for a matrix with one array per row.

    Null and NaN cells are skipped and rows may differ in length. Row totals need no shuffle.
    """
    numeric_df = df.select(
        F.col(index_col).alias("axis_index"),
        filter_valid_numbers(array_col).alias("cells"),
    )
    row_stats = numeric_df.select(
        "axis_index",
        F.size("cells").cast("bigint").alias("cell_count"),
        F.when(F.size("cells") > 0, array_sum("cells")).alias("total"),
        F.array_min("cells").alias("minimum"),
        F.array_max("cells").alias("maximum"),
    )
    cell = F.when(is_number("cell"), F.col("cell").cast("double"))
    column_stats = (
        df.select(F.posexplode(array_col).alias("index", "cell"))
        .groupBy(F.col("index").cast("bigint").alias("axis_index"))
        .agg(
            F.count(cell).alias("cell_count"),
            F.sum(cell).alias("total"),
            F.min(cell).alias("minimum"),
            F.max(cell).alias("maximum"),
        )
    )
    overall_stats = column_stats.agg(
        F.lit(0).cast("bigint").alias("axis_index"),
        F.coalesce(F.sum("cell_count"), F.lit(0)).alias("cell_count"),
        F.sum("total").alias("total"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
    )
    return union_with_source(
        {"row": row_stats, "column": column_stats, "all": overall_stats}, "axis"
    )


def matrix_cells(df: DataFrame, array_col: str, width: int) -> DataFrame:
    """Reshape each array into a matrix of ``width`` columns and return one row per cell.

    Each cell has a 0-based ``row_no`` and ``col_no``, its ``value`` and the full ``matrix_row``.
    Arrays whose length is not a multiple of ``width`` produce no cells.
    """
    matrix = reshape(F.col(array_col).cast("array<double>"), width)
    matrix_rows = df.select(
        "*", F.posexplode(matrix).alias("row_no", "matrix_row")
    ).drop(array_col)
    return matrix_rows.select("*", F.posexplode("matrix_row").alias("col_no", "value"))
