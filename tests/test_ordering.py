"""Test the distributed ordering operators against Spark's built-in, single-task window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows, max_partition_fraction, get_physical_plan
from tillhouse.operators import ordering, windows
from tillhouse.operators.ordering import ascending, descending
from tillhouse.operators.profiling import exact_quantiles

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(params=[3, 19])
def rows(request, spark, setting):
    """Return rows with nulls in every column. Half are identical, so ties span several partitions."""
    setting("spark.sql.shuffle.partitions", str(request.param))

    def make_column(name, cardinality):
        hashed_value = F.nullif(
            F.pmod(F.hash("id", F.lit(name)), F.lit(cardinality)), F.lit(0)
        )
        return F.when(F.col("id") % 2 == 0, 3).otherwise(hashed_value).alias(name)

    return spark.range(4000, numPartitions=12).select(
        make_column("key", 4), make_column("day", 9), make_column("value", 40)
    )


def test_with_position_matches_row_number(rows):
    sort_keys = [*descending("key"), *ascending("day", "value")]
    numbered_df = ordering.with_position(rows, sort_keys)
    assert_rows(
        numbered_df, rows.select(F.row_number().over(Window.orderBy(*sort_keys)), "*")
    )
    assert [row.position for row in numbered_df.collect()] == list(range(1, 4001))
    assert max_partition_fraction(numbered_df) < 0.45


@pytest.mark.parametrize("largest_first", [True, False])
def test_with_ranks_matches_window_ranking_functions(rows, largest_first):
    by_value = (descending if largest_first else ascending)("value")
    tiebreakers = ascending("day", "key")
    numbered_df = rows.withColumn(
        "place", F.row_number().over(Window.orderBy(*by_value, *tiebreakers))
    )
    expected = [
        rank.over(Window.partitionBy(*partition_keys).orderBy(*sort_keys))
        for partition_keys in ([], ["key"])
        for rank, sort_keys in (
            (F.row_number(), ["place"]),
            (F.rank(), by_value),
            (F.dense_rank(), by_value),
        )
    ]
    ranked_df = ordering.with_ranks(
        rows, "value", {"all": [], "key": ["key"]}, tiebreakers, largest_first
    )
    assert_rows(ranked_df, numbered_df.select(*rows.columns, *expected))


def test_with_neighbours_matches_lag_and_lead(rows):
    sort_keys = ascending("day", "value")
    window = Window.partitionBy("key").orderBy(*sort_keys)
    expected = (
        column.over(window)
        for column in (F.row_number(), F.lag("value"), F.lead("value"))
    )
    result_df = windows.with_neighbours(rows, "key", sort_keys, "value")
    assert "Union" in get_physical_plan(result_df)
    assert_rows(result_df, rows.select("*", *expected))


def test_running_totals_match_window_aggregates(rows):
    key_window = Window.partitionBy("key")
    running_window = key_window.orderBy(*ascending("day"))
    expected = (
        F.sum("value").over(running_window),
        F.sum("value").over(key_window),
        F.count("value").over(key_window),
    )
    result_df = windows.with_running_total(rows, "key", "day", "value")
    assert "Union" in get_physical_plan(result_df)
    assert_rows(result_df, rows.select("*", *expected))


def test_exact_quantiles_match_percentile(rows):
    quantiles = {"least": 0.0, "third": 1 / 3, "high": 0.777, "most": 1.0}
    expected = [
        (name, *rows.agg(F.percentile(name, list(quantiles.values()))).first()[0])
        for name in rows.columns
    ]
    assert_rows(exact_quantiles(rows, quantiles), expected)


def test_gaps_spanning_multiple_partitions_are_filled(spark):
    non_null_ids = (300, 301, 1700)
    series_df = spark.range(2000).withColumn(
        "value", F.when(F.col("id").isin(*non_null_ids), F.col("id"))
    )
    expected = [
        (
            row_id,
            row_id if row_id in non_null_ids else None,
            max((value for value in non_null_ids if value <= row_id), default=None),
            min((value for value in non_null_ids if value >= row_id), default=None),
        )
        for row_id in range(2000)
    ]
    assert_rows(
        ordering.fill_gaps(series_df, "value", ascending("id"), "before", "after"),
        expected,
    )


@pytest.mark.parametrize("shallow_rows", [0, 1000])
def test_pagination_does_not_duplicate_or_skip_rows(spark, shallow_rows):
    pages = [
        ordering.page(spark.range(25), descending("id"), offset, 10, shallow_rows)
        for offset in (0, 10, 20, 30)
    ]
    assert_rows(
        [row for page in pages for row in page.collect()],
        [(25 - n, n) for n in range(25)],
    )


def test_with_position_handles_empty_input(spark):
    assert ordering.with_position(spark.range(0), ascending("id")).collect() == []
