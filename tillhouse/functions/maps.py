"""Update map columns without creating duplicate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column


def drop_key(map_col: ColumnOrName, key: str) -> Column:
    """Remove ``key`` from the map if present."""
    return F.map_filter(map_col, lambda k, _: k != key)


def put_entry(map_col: ColumnOrName, key: str, value: Column) -> Column:
    """Set ``key`` to ``value``, overwriting any existing value."""
    return F.map_concat(drop_key(map_col, key), F.create_map(F.lit(key), value))


def put_if_absent(map_col: ColumnOrName, key: str, value: Column) -> Column:
    """Set ``key`` to ``value`` only if the key is not already in the map."""
    updated_map = F.map_concat(map_col, F.create_map(F.lit(key), value))
    return F.when(F.map_contains_key(map_col, key), as_column(map_col)).otherwise(
        updated_map
    )
