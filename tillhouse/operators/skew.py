"""Detect skewed keys and salt them to distribute their rows across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructType, VariantType

from tillhouse.functions.columns import quoted
from tillhouse.runtime import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
MIN_SAMPLE_HITS = 5
SALTS_PER_PARTITION = 4

# Keep the threshold well below a full partition so that sampling error does not hide a hot key.
HOT_PARTITION_FRACTION = 0.5


def hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the ``key`` values that exceed half an average shuffle partition, or ``None`` if none do.

    Each row holds a nullable ``hot_key`` and ``parts``, the number of salt buckets it needs. By
    construction, there are fewer than two hot keys per partition. Key frequencies are estimated from
    a seeded sample; the estimate only affects how work is distributed, never the results.
    """
    spark = df.sparkSession
    # PySpark ignores the seed unless the fraction is also passed by keyword.
    sample_df = df.select(F.col(key).alias("hot_key")).sample(
        fraction=SAMPLE_FRACTION, seed=0
    )
    key_counts = sample_df.groupBy("hot_key").count()
    estimated_partitions = (
        F.col("count")
        * get_shuffle_partitions(spark)
        / key_counts.agg(F.sum("count")).scalar()
    )
    hot_keys_df = (
        key_counts.where(F.col("count") >= MIN_SAMPLE_HITS)
        .select(
            "hot_key",
            F.ceil(estimated_partitions * SALTS_PER_PARTITION)
            .cast("int")
            .alias("parts"),
        )
        .where(F.col("parts") > SALTS_PER_PARTITION * HOT_PARTITION_FRACTION)
    )
    arrow_table = hot_keys_df.toArrow()
    return (
        spark.createDataFrame(arrow_table, hot_keys_df.schema)
        if arrow_table.num_rows
        else None
    )


def with_salt_count(
    df: DataFrame, key: str, hot_keys_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the salt bucket count from :func:`hot_keys` to each row, defaulting to 1 for other keys."""
    salt_counts = F.broadcast(hot_keys_df.toDF("_hot_key", output_col))
    joined_df = df.join(salt_counts, F.col(key).eqNullSafe(F.col("_hot_key")), "left")
    return joined_df.drop("_hot_key").withColumn(
        output_col, F.coalesce(output_col, F.lit(1))
    )


def row_salt(df: DataFrame) -> Column:
    """Return a salt that distributes rows with the same key, including duplicate rows.

    The salt hashes the row's values and partition ID and is independent of row order, so a task
    retried after executor loss assigns every row the same salt.
    """
    hashable_cols = (
        quoted(field.name) for field in df.schema if _is_hashable(field.dataType)
    )
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    return isinstance(data_type, AtomicType) and data_type != VariantType()
