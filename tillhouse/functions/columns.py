"""Shared helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Sequence[Column]) -> Column:
    """Return true where at least one condition is true."""
    return reduce(or_, conditions) if conditions else F.lit(False)


def count_true(conditions: Sequence[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must not be null."""
    return reduce(add, (condition.cast("int") for condition in conditions), F.lit(0))


def first_match(cases: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. Null conditions are treated as false."""
    if not cases:
        return F.lit(default)
    case_expr = reduce(lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0]))
    return case_expr.otherwise(default)


def map_values_by_lookup(value: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up values in a literal mapping, returning null for missing keys."""
    if not mapping:
        return F.lit(None)
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), as_column(value))
