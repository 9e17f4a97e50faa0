"""Skew-aware joins and join validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.operators.skew import hot_keys, row_salt, with_salt_count
from tillhouse.runtime import fits_broadcast, get_shuffle_partitions

_LEFT_SALT = "_left_salt"
_RIGHT_SALT = "_right_salt"
_PARTS = "_parts"
_MATCHED = "_matched"
_GRID_STRIPS = 64
_SPREAD_KINDS = ("inner", "left", "right", "left_semi", "left_anti")


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique appears in multiple rows."""


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    left_is_unique: bool = False,
    right_is_unique: bool = False,
    left_source: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware equi-join that returns the same rows as ``left.join(right, on, how)``.

    A side within the session's broadcast threshold is broadcast. Otherwise, hot keys on either
    side are salted and the matching rows on the other side are replicated for every salt value.
    Declaring a side unique skips its hot key detection, saving a scan of its join key.
    If ``left`` is itself a join result, pass the table its key comes from as ``left_source`` to
    detect hot keys there instead.
    """
    if how not in _SPREAD_KINDS:
        raise ValueError(f"how must be one of {_SPREAD_KINDS}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if how == "right":
        swapped_flags = {
            "left_is_unique": right_is_unique,
            "right_is_unique": left_is_unique,
        }
        columns = [*keys, *left.drop(*keys).columns, *right.drop(*keys).columns]
        return spread_join(right, left, keys, "left", **swapped_flags).select(
            *map(quoted, columns)
        )
    if how in ("left_semi", "left_anti") and not right_is_unique:
        right, right_is_unique = right.select(*keys).distinct(), True
    if fits_broadcast(right):
        return left.join(F.broadcast(right), keys, how)
    if how == "inner" and fits_broadcast(left):
        return F.broadcast(left).join(right, keys, how)

    # A hot composite key implies a hot value in its first column, so salting that column is enough.
    first_key = keys[0]
    right = right.where(F.col(first_key).isNotNull())
    left_hot_keys = (
        None
        if left_is_unique
        else hot_keys(left if left_source is None else left_source, first_key)
    )
    right_hot_keys = None if right_is_unique else hot_keys(right, first_key)
    if left_hot_keys is not None:
        left, right = (
            side.drop(_PARTS)
            for side in _salt_join_inputs(
                left, right, first_key, left_hot_keys, _LEFT_SALT
            )
        )
        keys.append(_LEFT_SALT)
    if right_hot_keys is None:
        return left.join(right, keys, how).drop(_LEFT_SALT)

    right, left = _salt_join_inputs(right, left, first_key, right_hot_keys, _RIGHT_SALT)
    joined_df = left.join(
        right.withColumnRenamed(_PARTS, _MATCHED), [*keys, _RIGHT_SALT], how
    )
    # A left row whose key is hot on the right matches in at least one salt bucket, so drop unmatched replicas.
    is_unmatched_replica = F.isnull(_MATCHED) & (F.col(_PARTS) > 1)
    return joined_df.where(~is_unmatched_replica).drop(
        _LEFT_SALT, _RIGHT_SALT, _PARTS, _MATCHED
    )


def join_dimensions(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join facts to each dimension on its key, detecting hot keys only in the input tables."""
    joined_df = facts
    for key, dimension in dimensions.items():
        joined_df = spread_join(joined_df, dimension, key, how, left_source=facts)
    return joined_df


def _salt_join_inputs(
    skewed_df: DataFrame, replicated_df: DataFrame, key: str, hot: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    salt = F.pmod(row_salt(skewed_df), _PARTS).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), F.col(_PARTS) - 1))
    return (
        with_salt_count(skewed_df, key, hot, _PARTS).withColumn(name, salt),
        with_salt_count(replicated_df, key, hot, _PARTS).withColumn(name, all_salts),
    )


def with_match_flag(df: DataFrame, other: DataFrame, key: str, name: str) -> DataFrame:
    """Flag rows whose key exists in ``other``. Null keys never match, and the row count is preserved."""
    distinct_keys = other.select(key).distinct().withColumn(name, F.lit(True))
    joined_df = spread_join(df, distinct_keys, key, "left", right_is_unique=True)
    return joined_df.select(
        *map(quoted, df.columns), F.col(name).isNotNull().alias(name)
    )


def reconcile(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_only: str = "left_only",
    right_only: str = "right_only",
) -> DataFrame:
    """Perform a full outer join, setting ``side`` to ``both``, ``left_only`` or ``right_only``.

    Spark cannot apply broadcast or skew optimizations to a full outer join, so this unions a left
    join with an anti join, which support both.
    """
    joined_df = spread_join(left, right.withColumn("side", F.lit("both")), key, "left")
    unmatched_df = spread_join(right, left, key, "left_anti").withColumn(
        "side", F.lit(right_only)
    )
    return joined_df.fillna({"side": left_only}).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def join_many_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join after validating that the keys of ``right`` are unique, to prevent fan-out."""
    duplicate = (
        right.groupBy(*keys).agg(F.count("*").alias("_rows")).where("_rows > 1").head()
    )
    if duplicate is not None:
        *key_values, row_count = duplicate
        raise DuplicateKeyError(
            f"{row_count} rows share the key {dict(zip(keys, key_values))}"
        )
    return spread_join(left, right, keys, how, right_is_unique=True)


def key_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count each table's rows per key, including null, as ``lefts`` and ``rights``.

    Both tables are compared in a single aggregation, so a hot key shuffles only one row per task.
    """
    tagged_df = left.select(key, F.lit(True).alias("_on_left")).union(
        right.select(key, F.lit(False))
    )
    is_left = F.col("_on_left")
    return tagged_df.groupBy(key).agg(
        F.count_if(is_left).alias("lefts"), F.count_if(~is_left).alias("rights")
    )


def join_cardinality(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row with the row count of each join type, computed from key counts without joining."""
    left_count = F.col("lefts")
    right_count = F.col("rights")
    is_null = F.col(key).isNull()
    totals = (
        key_counts(left, right, key)
        .agg(
            F.sum(F.when(~is_null, left_count * right_count)).alias("pairs"),
            F.sum(F.when(is_null, left_count * right_count)).alias("null_pairs"),
            F.sum(F.when(is_null | (right_count == 0), left_count)).alias("lone_lefts"),
            F.sum(F.when(is_null | (left_count == 0), right_count)).alias(
                "lone_rights"
            ),
            F.count_if(~is_null & (right_count > 1)).alias("repeated_right_keys"),
        )
        .fillna(0)
    )
    return totals.selectExpr(
        "pairs AS inner_rows",
        "pairs + lone_lefts AS left_rows",
        "pairs + lone_rights AS right_rows",
        "pairs + lone_lefts + lone_rights AS full_rows",
        "pairs + null_pairs AS null_safe_rows",
        "repeated_right_keys",
        "repeated_right_keys = 0 AS many_to_one",
    )


def complete_grid(cells: DataFrame, rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Densify a sparse report to one row per pair of labels, with null measures for missing cells.

    ``rows`` and ``columns`` each hold one column of distinct labels, and the grid is their cross join.
    Column labels are hashed into buckets and each row label is replicated once per bucket, so the
    work is evenly distributed and scales only with the size of the report.
    """
    (row_label,), (column_label,) = rows.columns, columns.columns
    bucketed_columns = columns.withColumn(
        "_strip", F.pmod(F.hash(column_label), F.lit(_GRID_STRIPS))
    )
    replicated_rows = rows.withColumn(
        "_strip", F.explode(F.sequence(F.lit(0), F.lit(_GRID_STRIPS - 1)))
    )
    partitioned_rows = replicated_rows.repartition(
        get_shuffle_partitions(cells.sparkSession), row_label, "_strip"
    )
    grid = partitioned_rows.join(bucketed_columns, "_strip").drop("_strip")
    return grid.join(cells, [row_label, column_label], "left")
