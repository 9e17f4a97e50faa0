"""Generate synthetic sales data of any size for load and skew tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_REGION = 1
_SHARE_RESOLUTION = 1_000_000


def generate_sales(
    spark: SparkSession,
    num_rows: int,
    seed: int = 0,
    num_customers: int = 100_000,
    num_regions: int = 10,
    amount_upper_bound: int = 1_000,
    hot_key_fraction: float = 0.8,
) -> DataFrame:
    """Generate sales with sequential IDs starting at 1 and an additional, skewed region key.

    ``skewed_region_id`` is forced to ``HOT_REGION`` for ``hot_key_fraction`` of the rows.
    Each value is a hash of the ID and the seed, so the output is deterministic regardless of
    partitioning or task retries.
    """

    def random_int(salt: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(f"{seed}/{salt}"), "id"), F.lit(upper_bound))

    use_hot_key = (
        random_int("forced", _SHARE_RESOLUTION) < hot_key_fraction * _SHARE_RESOLUTION
    )
    skewed_region = F.when(use_hot_key, HOT_REGION).otherwise(
        random_int("skewed_region", num_regions)
    )
    return spark.range(1, num_rows + 1).select(
        "id",
        random_int("customer", num_customers).alias("customer_id"),
        random_int("region", num_regions).cast("int").alias("region_id"),
        skewed_region.cast("int").alias("skewed_region_id"),
        random_int("amount", amount_upper_bound).alias("amount"),
    )
