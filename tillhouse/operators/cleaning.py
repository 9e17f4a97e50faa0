"""Utilities for cleaning column names, nested structs, data types and missing values."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.columns import any_of, count_true, quoted
from tillhouse.functions.numbers import is_number, unrounded_mean
from tillhouse.functions.text import WHITE_SPACE


class NameCollisionError(ValueError):
    """Raised when an operation would produce duplicate column names."""


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters and projections reuse without recomputing.

    Predicate pushdown inlines a column's expression into each filter, but never through a
    generator, so the expression is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def require_unique_names(names: Sequence[str]) -> None:
    """Raise :class:`NameCollisionError` if any names are duplicated, ignoring case."""
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicates:
        raise NameCollisionError(
            f"several columns would be named {', '.join(duplicates)}"
        )


def rename_all(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Apply ``rename`` to every column name, raising an error on collisions."""
    names = [rename(name) for name in df.columns]
    require_unique_names(names)
    return df.toDF(*names)


def normalize_names(df: DataFrame) -> DataFrame:
    """Normalize names such as ``Order Id`` and ``Discount(pct)`` to ``order_id`` and ``discountpct``."""

    def normalize(name: str) -> str:
        underscored = re.sub(
            f"[{WHITE_SPACE}]+|-", "_", name.strip(WHITE_SPACE).lower()
        )
        return re.sub("[()]", "", underscored)

    return rename_all(df, normalize)


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that do not exist."""
    return df.select(*(quoted(name) for name in columns if name in df.columns))


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into ``parent_child`` columns."""

    def iter_leaf_paths(
        schema: StructType, prefix: tuple[str, ...]
    ) -> Iterator[tuple[str, ...]]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_paths(field.dataType, (*prefix, field.name))
            else:
                yield (*prefix, field.name)

    paths = list(iter_leaf_paths(df.schema, ()))
    names = [separator.join(path) for path in paths]
    require_unique_names(names)
    return df.select(*(".".join(map(quoted, path)) for path in paths)).toDF(*names)


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types; values that cannot be cast become null."""
    return df.withColumns(
        {name: F.col(quoted(name)).try_cast(dtype) for name, dtype in types.items()}
    )


def missing_flags(df: DataFrame, columns: Sequence[str] | None = None) -> list[Column]:
    """Return a null-or-NaN predicate per column (default: all). Blank strings do not count as missing."""
    float_columns = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    return [
        ~is_number(quoted(name)) if name in float_columns else F.isnull(quoted(name))
        for name in (df.columns if columns is None else columns)
    ]


def drop_missing(
    df: DataFrame, how: str = "any", columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with missing values in ``any`` or ``all`` of ``columns`` (default: every column)."""
    flags = missing_flags(df, columns)
    if how == "any":
        return df.where(~any_of(flags))
    if how == "all":
        return df.where(any_of([~flag for flag in flags]))
    raise ValueError(f"how must be 'any' or 'all', not {how!r}")


def with_missing_count(df: DataFrame, name: str = "null_count") -> DataFrame:
    """Add the number of missing values in each row."""
    return df.withColumn(name, count_true(missing_flags(df)))


def fill_with_mean(df: DataFrame, column: str, flag_col: str = "imputed") -> DataFrame:
    """Cast ``column`` to double, impute missing values with the mean, and flag the imputed rows."""
    (is_missing,) = missing_flags(df, [column])
    mean = df.where(~is_missing).agg(unrounded_mean(column)).scalar()
    filled = F.when(is_missing, mean).otherwise(F.col(column).cast("double"))
    return df.withColumns({flag_col: is_missing, column: filled})
