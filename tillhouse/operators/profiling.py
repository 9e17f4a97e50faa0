"""Exact data profiling: missing values, distributions and skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, count_true, quoted
from tillhouse.functions.numbers import is_number, safe_divide, unrounded_mean
from tillhouse.operators.cleaning import missing_flags
from tillhouse.operators.ordering import ascending, descending
from tillhouse.runtime import get_shuffle_partitions, written

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def missing_values(df: DataFrame) -> DataFrame:
    """Count nulls and NaNs per column in a single pass, with table totals reported under ``*``."""
    flags = missing_flags(df)
    null_counts = [F.count_if(flag) for flag in flags]
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.lit([*df.columns, "*"]).alias("column_name"),
        F.array(*null_counts, F.coalesce(F.sum(count_true(flags)), F.lit(0))).alias(
            "null_count"
        ),
        F.array(*null_counts, F.count_if(any_of(flags))).alias("rows_with_null"),
    )
    column_stats = counts.select(
        "row_count",
        F.inline(F.arrays_zip("column_name", "null_count", "rows_with_null")),
    )
    return column_stats.selectExpr(
        "column_name",
        "row_count",
        "null_count",
        "rows_with_null",
        "null_count > 0 AS has_nulls",
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per non-null value, most frequent first."""
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.orderBy(*descending("row_count"), *ascending(column))


def describe(df: DataFrame, quantiles: Mapping[str, float] = QUARTILES) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quantiles per column. All columns must be numeric."""

    def summarize_column(name: str, is_missing: Column) -> Column:
        value = F.when(~is_missing, F.col(quoted(name)))
        as_double = value.cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            unrounded_mean(value).alias("mean_value"),
            F.stddev_samp(as_double).alias("std_sample"),
            F.stddev_pop(as_double).alias("std_population"),
            F.min(as_double).alias("min_value"),
            F.max(as_double).alias("max_value"),
        )

    summaries = F.array(*map(summarize_column, df.columns, missing_flags(df)))
    column_stats = df.agg(summaries.alias("summaries")).select(F.inline("summaries"))
    joined_df = column_stats.join(exact_quantiles(df, quantiles), "column_name", "left")
    return joined_df.select(*column_stats.columns[:-1], *quantiles, "max_value")


def exact_quantiles(
    df: DataFrame, quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute linearly interpolated quantiles, returning one row per column with non-missing values.

    Spark's ``percentile`` collects all distinct values in one task. This range-partitions the value
    counts into blocks instead, and sorts and scans only the blocks that contain a quantile index.
    """
    numeric_df = df.select(
        *(F.col(quoted(name)).cast("double").alias(name) for name in df.columns)
    )
    values = numeric_df.unpivot([], None, "column_name", "value").where(
        is_number("value")
    )
    histogram = written(
        values.groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
        .repartitionByRange("column_name", "value")
        .withColumn("block", F.spark_partition_id()),
        "histogram",
    )
    column_window = Window.partitionBy("column_name")
    block_stats = (
        histogram.groupBy("column_name", "block")
        .agg(F.sum("rows").alias("rows"))
        .withColumn(
            "start", F.sum("rows").over(column_window.orderBy("block")) - F.col("rows")
        )
        .withColumn("last_index", F.sum("rows").over(column_window) - 1)
    )
    indexes = {
        name: F.col("last_index") * probability
        for name, probability in quantiles.items()
    }

    def contains_index(index: Column) -> Column:
        return (F.col("start") <= index) & (index < F.col("start") + F.col("rows"))

    def interpolate(index: Column) -> Column:
        lower = F.max(F.when(contains_index(F.floor(index)), F.col("value")))
        upper = F.max(F.when(contains_index(F.ceil(index)), F.col("value")))
        interpolated = lower + (upper - lower) * F.max(index - F.floor(index))
        return F.when(lower == upper, lower).otherwise(interpolated)

    block_filters = [
        contains_index(round_fn(index))
        for index in indexes.values()
        for round_fn in (F.floor, F.ceil)
    ]
    # Safe to broadcast: at most two blocks per column and quantile.
    target_blocks = F.broadcast(block_stats.where(any_of(block_filters)).drop("rows"))
    block_window = Window.partitionBy("column_name", "block").orderBy("value")
    value_ranges = histogram.join(target_blocks, ["column_name", "block"]).withColumn(
        "start", F.col("start") + F.sum("rows").over(block_window) - F.col("rows")
    )
    return value_ranges.groupBy("column_name").agg(
        *(interpolate(index).alias(name) for name, index in indexes.items())
    )


def key_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count, row share and skew factor (count / mean count) per value of each column.

    Map-side aggregation means a hot value shuffles only one row per task.
    """
    string_df = df.select(*(F.col(name).cast("string") for name in columns))
    counts = (
        string_df.unpivot([], None, "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("row_count"))
    )
    column_stats = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("table_rows"),
        unrounded_mean("row_count").alias("mean_rows"),
    )
    return counts.join(F.broadcast(column_stats), "column_name").select(
        *counts.columns,
        safe_divide("row_count", "table_rows").alias("row_share"),
        safe_divide("row_count", "mean_rows").alias("skew_factor"),
    )


def partition_sizes(df: DataFrame, keys: Sequence[Column | str] = ()) -> DataFrame:
    """Count rows per non-empty partition, for the current partitioning or a simulated shuffle on ``keys``.

    Target partition IDs are computed by hashing the keys without running the shuffle, so the
    diagnostic is not itself slowed down by a hot key.
    """
    if keys:
        partition_id = F.pmod(
            F.hash(*keys), F.lit(get_shuffle_partitions(df.sparkSession))
        )
    else:
        partition_id = F.spark_partition_id()
    sizes = (
        df.select(partition_id.alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count("*").alias("row_count"))
    )
    totals = sizes.agg(
        F.struct(F.sum("row_count").alias("all"), F.avg("row_count").alias("mean"))
    )
    return sizes.withColumn("rows", totals.scalar()).select(
        *sizes.columns,
        safe_divide("row_count", "rows.all").alias("row_share"),
        safe_divide("row_count", "rows.mean").alias("skew_factor"),
    )
