"""Apply user-defined Python functions to DataFrames.

Rows are passed to Python in Arrow batches, so nulls become ``None`` and 64-bit IDs keep their
precision. Functions should have no side effects, because Spark retries tasks after executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from tillhouse.functions.columns import ColumnOrName
from tillhouse.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BATCH_ROWS = 10_000

# A task flushes its partial aggregates once it has buffered this many groups.
GROUPS_IN_MEMORY = 100_000


@dataclass(frozen=True)
class Reducer:
    """A custom aggregation that reduces a group's unordered values to one value of ``data_type``.

    ``merge`` combines partial aggregates; for a sum, maximum or greatest common divisor it is the
    same as ``function``. With ``merge``, groups of any size are pre-aggregated map-side and
    ``function`` receives lists. Without it, ``function`` receives a lazy iterator over the entire
    group, which a single task must read.
    """

    function: Callable[[Iterable[Any]], Any]
    data_type: str
    merge: Callable[[list[Any]], Any] | None = None


def apply_to_value(
    rule: Callable[[Any], Any], column: ColumnOrName, data_type: str
) -> Column:
    """Apply ``rule`` to every value of ``column``, including ``None``, using an Arrow UDF."""
    result_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(result_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array(map(rule, values.to_pylist()), arrow_type, size=len(values))

    return F.arrow_udf(apply, result_type)(column)


def apply_to_row(
    rule: Callable[[dict], Any], columns: Sequence[str], data_type: str
) -> Column:
    """Apply ``rule`` to each row, passed as a dictionary of the given columns."""
    return apply_to_value(rule, F.struct(*columns), data_type)


def expand_rows(
    df: DataFrame,
    column: str,
    generator: Callable[[Any], Iterable[Any]],
    data_type: str,
    position: str = "position",
    name: str = "value",
) -> DataFrame:
    """Explode ``column`` into one row per item yielded by ``generator``, with a 1-based position.

    Output is streamed in batches, so a single value may yield more items than fit in memory.
    """
    passthrough_fields = [field for field in df.schema if field.name != column]
    passthrough_cols = [field.name for field in passthrough_fields]
    schema = (
        StructType(passthrough_fields)
        .add(position, "integer")
        .add(name, DataType.fromDDL(data_type))
    )
    item_type = to_arrow_type(schema[name].dataType)

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_items = (
                (row_index, item_position, item)
                for row_index, value in enumerate(batch[column].to_pylist())
                for item_position, item in enumerate(generator(value), start=1)
            )
            for chunk in batched(indexed_items, BATCH_ROWS):
                row_indices, item_positions, items = zip(*chunk)
                passthrough_arrays = (
                    batch.select(passthrough_cols).take(pa.array(row_indices)).columns
                )
                new_arrays = [
                    pa.array(item_positions, pa.int32()),
                    pa.array(items, item_type),
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, *new_arrays],
                    [*passthrough_cols, position, name],
                )

    return df.mapInArrow(expand_batches, schema)


def reduce_groups(
    df: DataFrame, keys: Sequence[str], column: str, reducers: Mapping[str, Reducer]
) -> DataFrame:
    """Aggregate each group into a ``value_count`` of non-null values and one column per reducer.

    If ``keys`` is empty, all rows form one group. Groups with only nulls get null reducer results.
    """
    if not keys:
        return reduce_groups(
            df.withColumn("_all", F.lit(True)), ["_all"], column, reducers
        ).drop("_all")
    values_df = df.select(*keys, F.col(column).alias("_value"))
    result_df = _reduce_with_merge(
        values_df, keys, {name: r for name, r in reducers.items() if r.merge}
    )
    for name, reducer in reducers.items():
        if not reducer.merge:
            keyed_df = values_df.where(F.isnotnull("_value")).select(
                F.struct(*keys).alias("_group"), "_value"
            )
            reduced_df = _reduce_streamed(keyed_df, reducer).toDF("_group", name)
            result_df = result_df.withColumn("_group", F.struct(*keys)).join(
                reduced_df, "_group", "left"
            )
    return result_df.select(*keys, "value_count", *reducers)


def _reduce_streamed(keyed_df: DataFrame, reducer: Reducer) -> DataFrame:
    """Stream each group through the reducer in batches, without buffering the group in memory."""
    schema = keyed_df.select("_group").schema.add(
        "_result", DataType.fromDDL(reducer.data_type)
    )
    result_type = to_arrow_type(schema["_result"].dataType)

    def reduce_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        values = (
            value
            for batch in chain([first_batch], batches)
            for value in batch["_value"].to_pylist()
        )
        result = pa.array([reducer.function(values)], result_type)
        yield pa.record_batch({"_group": first_batch["_group"][:1], "_result": result})

    return keyed_df.groupBy("_group").applyInArrow(reduce_group, schema)


def _reduce_with_merge(
    values_df: DataFrame, keys: Sequence[str], reducers: Mapping[str, Reducer]
) -> DataFrame:
    """Pre-aggregate map-side so each task shuffles one row per group, then merge the partial results."""
    schema = values_df.select(*keys).schema.toNullable().add("value_count", "long")
    for name, reducer in reducers.items():
        schema = schema.add(name, DataType.fromDDL(reducer.data_type))
    arrow_schema, keys, reducer_list = (
        to_arrow_schema(schema),
        list(keys),
        list(reducers.values()),
    )
    partials_df = values_df.mapInArrow(
        lambda batches: _reduce_partition(batches, keys, reducer_list, arrow_schema),
        schema,
    )
    grouped_df = partials_df.groupBy(*keys).agg(
        F.sum("value_count").alias("value_count"),
        *(F.collect_list(name).alias(name) for name in reducers),
    )
    return grouped_df.withColumns(
        {
            name: _reduce_list(reducer.merge, name, reducer.data_type)
            for name, reducer in reducers.items()
        }
    )


def _reduce_partition(
    batches: Iterable[pa.RecordBatch],
    keys: list[str],
    reducers: list[Reducer],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    initial_state = (0, [None] * len(reducers))
    groups: dict[tuple, tuple[int, list[Any]]] = {}
    for batch in batches:
        grouped_table = (
            pa.table(batch)
            .group_by(keys, use_threads=False)
            .aggregate([("_value", "list")])
        )
        for *key, group_values in zip(
            *(grouped_table[name].to_pylist() for name in [*keys, "_value_list"])
        ):
            count, previous_results = groups.setdefault(tuple(key), initial_state)
            values = [value for value in group_values if value is not None]
            if values:
                results = [reducer.function(values) for reducer in reducers]
                if count:
                    results = [
                        r.merge(pair)
                        for r, *pair in zip(reducers, previous_results, results)
                    ]
                groups[tuple(key)] = (count + len(values), results)
        if len(groups) >= GROUPS_IN_MEMORY:
            yield from _to_record_batches(groups, schema)
            groups = {}
    yield from _to_record_batches(groups, schema)


def _to_record_batches(
    groups: dict[tuple, tuple[int, list[Any]]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(groups.items(), BATCH_ROWS):
        columns = zip(*((*key, count, *results) for key, (count, results) in chunk))
        yield pa.record_batch(list(map(list, columns)), schema=schema)


def _reduce_list(
    function: Callable[[list[Any]], Any], array_col: str, data_type: str
) -> Column:
    return apply_to_value(
        lambda values: function(values) if values else None, array_col, data_type
    )
