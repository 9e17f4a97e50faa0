"""Test that results stay complete and correct when all shuffle output is lost mid-read."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from tillhouse.operators.joins import spread_join
from tillhouse.operators.ordering import ascending, with_position
from tillhouse.operators.windows import with_neighbours

pytestmark = pytest.mark.usefixtures("no_broadcast", "many_partitions")

ROWS = 6000


@pytest.fixture
def orders(spark):
    """Return skewed orders in which half of the rows are identical."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 300)
    return spark.range(ROWS, numPartitions=8).select(
        key.alias("key"), (key * 2).alias("value")
    )


def read_with_executor_loss(df):
    spark_env = df.sparkSession.sparkContext._jsc.sc().env()
    for index, row in enumerate(df.toLocalIterator()):
        if index % (ROWS // 3) == 0:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        yield row


def test_salted_join_is_correct_after_executor_loss(spark, orders):
    names_df = spark.range(200).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    joined_df = spread_join(orders, names_df, "key", "left")
    assert_rows(
        read_with_executor_loss(joined_df), orders.join(names_df, "key", "left")
    )


def test_global_row_numbers_are_correct_after_executor_loss(orders):
    numbered_df = with_position(orders, ascending("key"))
    assert [row.position for row in read_with_executor_loss(numbered_df)] == list(
        range(1, ROWS + 1)
    )


def test_hot_key_row_numbers_are_correct_after_executor_loss(orders):
    rows = read_with_executor_loss(
        with_neighbours(orders, "key", ascending("value"), "value")
    )
    assert sorted(row.position for row in rows if row.key == 0) == list(
        range(1, ROWS // 2 + 1)
    )
