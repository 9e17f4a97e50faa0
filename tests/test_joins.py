import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, max_partition_fraction, get_physical_plan
from tillhouse.operators import joins
from tillhouse.operators.joins import (
    DuplicateKeyError,
    join_many_to_one,
    reconcile,
    spread_join,
)
from tillhouse.operators.skew import hot_keys, row_salt


@pytest.fixture
def facts(spark):
    """Return skewed facts: a third are identical rows with key 0, and a fifth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 10 < 7, F.col("id") % 500)
    return spark.range(45_000, numPartitions=16).select(
        key.alias("key"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("fact")
    )


@pytest.fixture
def details(spark):
    """Return skewed details: half have key 1, key 0 occurs twice, and some keys are missing or null."""
    key = F.when(F.col("id") >= 1000, 1).when(F.col("id") < 800, F.col("id") % 400 * 2)
    return spark.range(2000, numPartitions=4).select(
        key.alias("key"), F.col("id").alias("detail")
    )


def test_hot_keys_include_null(facts, details):
    assert_rows(hot_keys(facts, "key").select("hot_key"), [(0,), (None,)])
    assert 1 in dict(hot_keys(details, "key").collect())
    assert hot_keys(details, "detail") is None
    assert hot_keys(facts.where("false"), "key") is None


def test_hot_key_detection_is_deterministic(facts, setting):
    setting("spark.sql.shuffle.partitions", "64")
    assert len({frozenset(hot_keys(facts, "key").collect()) for _ in range(5)}) == 1


def test_salt_is_independent_of_row_order_within_partition(facts):
    salted_dfs = [
        df.select("*", row_salt(df))
        for df in (facts, facts.sortWithinPartitions("key"))
    ]
    assert_rows(*salted_dfs)


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, details, how, no_broadcast):
    joined_df = spread_join(facts, details, "key", how)
    plan = get_physical_plan(joined_df)
    assert re.search(r"SortMergeJoin \[key#\w+, _left_salt", plan)
    assert all(
        "_hot_key" in line for line in plan.splitlines() if "BroadcastHashJoin" in line
    )
    assert joined_df.columns == facts.join(details, "key", how).columns
    assert_rows(joined_df, facts.join(details, "key", how))


def test_salted_join_handles_hot_key_on_both_sides(spark, no_broadcast):
    left_df = spark.range(1500).select(
        F.greatest(F.col("id") - 1000, F.lit(0)).alias("key"), "id"
    )
    right_df = left_df.withColumnRenamed("id", "other_id").where("key <> 7")
    aggregates = (
        F.count("*"),
        F.count("other_id"),
        F.sum(F.col("id") * F.col("other_id")),
    )
    joined_df = spread_join(left_df, right_df, "key", "left")
    assert "_left_salt" in get_physical_plan(
        joined_df
    ) and "_right_salt" in get_physical_plan(joined_df)
    assert_rows(
        joined_df.agg(*aggregates),
        left_df.join(right_df, "key", "left").agg(*aggregates),
    )


def test_salting_distributes_duplicate_rows_across_partitions(
    facts, details, no_broadcast, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    unique_details_df = details.where("detail < 400")
    assert max_partition_fraction(facts.join(unique_details_df, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(spread_join(facts, unique_details_df, "key", "left"))
        < 1 / 4
    )


def test_chained_joins_detect_hot_keys_only_on_base_tables(
    facts, details, no_broadcast, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        joins,
        "hot_keys",
        lambda df, key: plans.append(get_physical_plan(df)) or hot_keys(df, key),
    )
    first_dim_df = details.where("detail < 400")
    second_dim_df = details.select(F.col("detail").alias("fact"))
    joined_df = joins.join_dimensions(
        facts, {"key": first_dim_df, "fact": second_dim_df}
    )
    assert len(plans) == 4 and not any("Join" in plan for plan in plans)
    assert_rows(joined_df, facts.join(first_dim_df, "key").join(second_dim_df, "fact"))


def test_small_table_is_broadcast_without_salting(facts, details):
    plan = get_physical_plan(spread_join(facts, details, "key", "left"))
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_reconcile_matches_full_outer_join(facts, details, no_broadcast):
    assert_rows(
        reconcile(facts, details, "key").drop("side"),
        facts.join(details, "key", "full"),
    )


def test_salted_join_rejects_unsupported_join_type(facts, details):
    with pytest.raises(ValueError, match="full"):
        spread_join(facts, details, "key", "full")


def test_many_to_one_rejects_duplicate_join_keys(table):
    sales_df = table([("a", 1), ("a", 1), ("a", 2)], "product string, year int")
    targets_df = table(
        [("a", 1, 10), ("a", 2, 20)], "product string, year int, target int"
    )
    assert join_many_to_one(sales_df, targets_df, ["product", "year"]).count() == 3
    with pytest.raises(DuplicateKeyError, match="'product': 'a'"):
        join_many_to_one(sales_df.drop("year"), targets_df, ["product"])


def test_rows_differing_only_in_nested_fields_get_distinct_salts(spark):
    df = spark.range(100, numPartitions=1).selectExpr(
        "struct(struct(id)) AS nested", "struct(map(1, 2)) AS tags"
    )
    assert df.select(row_salt(df)).distinct().count() == 100
