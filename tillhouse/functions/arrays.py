"""Array transformations and aggregations with no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.functions.numbers import is_number


def count_occurrences(array: ColumnOrName, value: Column) -> Column:
    """Count the elements equal to ``value``."""
    return F.size(array) - F.size(F.array_remove(array, value))


def first_index(array: ColumnOrName, value: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``value``, or -1 if not found."""
    return (F.array_position(array, value) - 1).cast("int")


def remove_first(array: ColumnOrName, value: Column) -> Column:
    """Remove only the first occurrence of ``value`` from the array."""
    index = first_index(array, value)
    remaining = F.concat(
        F.slice(array, 1, index), F.slice(array, index + 2, F.size(array))
    )
    return F.when(index >= 0, remaining).otherwise(as_column(array))


def filter_valid_numbers(array: ColumnOrName) -> Column:
    """Cast the elements to double and drop nulls and NaNs. A null array becomes an empty array."""
    valid_numbers = F.filter(as_column(array).cast("array<double>"), is_number)
    return F.coalesce(valid_numbers, F.array())


def array_sum(array: ColumnOrName) -> Column:
    """Sum an array of doubles from left to right, returning 0 for an empty array."""
    return F.aggregate(array, F.lit(0.0), lambda acc, x: acc + x)


def reshape(array: ColumnOrName, width: int) -> Column:
    """Split a flat array into rows of ``width`` elements. Returns null if it is empty or does not divide evenly."""
    length = F.size(array)
    starts = F.sequence(F.lit(1), length, F.lit(width))
    rows = F.transform(starts, lambda start: F.slice(array, start, width))
    return F.when((length > 0) & (length % width == 0), rows)


def elementwise(
    left: ColumnOrName,
    right: ColumnOrName,
    operation: Callable[[Column, Column], Column],
) -> Column:
    """Apply a binary operation such as ``operator.add`` element-wise. Returns null if the array lengths differ."""
    return F.when(
        F.array_size(left) == F.array_size(right),
        F.zip_with(left, right, lambda a, b: operation(a, b)),
    )


def slice_columns(
    array: ColumnOrName, start: int = 0, stop: int | None = None
) -> Column:
    """Slice the columns of a matrix stored as one array per row, using Python slice semantics."""
    size = F.array_size(array)

    def clamp_index(index: int) -> Column:
        return (
            F.greatest(size + index, F.lit(0))
            if index < 0
            else F.least(size, F.lit(index))
        )

    start_index = clamp_index(start)
    stop_index = size if stop is None else clamp_index(stop)
    return F.slice(
        array, start_index + 1, F.greatest(stop_index - start_index, F.lit(0))
    )


def full(fill_value: float, *shape: int | Column) -> Column:
    """Create an array or matrix of the given shape, filled with ``fill_value``."""
    result = F.lit(fill_value)
    for size in reversed(shape):
        result = F.array_repeat(result, size)
    return result


def zeros(*shape: int | Column) -> Column:
    """Create an array or matrix of zeros."""
    return full(0.0, *shape)


def ones(*shape: int | Column) -> Column:
    """Create an array or matrix of ones."""
    return full(1.0, *shape)
