"""DataFrame unions and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Apply :func:`union_by_name`, prepending a ``source_col`` column that names each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle or any state.

    Streaming deduplication has no map-side step. This adds one, so that a heavily duplicated row
    does not overload a single task. Nested columns are not supported.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], count_col: str = "copies"
) -> DataFrame:
    """Keep one row per key and add the key's original row count as ``count_col``.

    The maximum row by struct ordering is kept, which is deterministic and prefers non-null values.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        F.count("*").alias(count_col), F.max(F.struct(*value_cols)).alias("_row")
    )
    return deduplicated_df.select(*keys, count_col, "_row.*")
