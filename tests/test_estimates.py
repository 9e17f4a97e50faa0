"""Test reports without a reference SQL query against exact results and error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import write_tables
from tests.support import assert_rows, get_test_data_dir
from tillhouse.plans import profiles, storage
from tillhouse.sources.dataset import read_table
from tillhouse.sources.synthetic import generate_sales


@pytest.fixture(params=["given", "awkward"])
def data_dir(request, awkward_dir):
    return get_test_data_dir("sf0.01") if request.param == "given" else awkward_dir


@pytest.fixture
def orders(spark, data_dir):
    return read_table(spark, data_dir, "retail_orders")


def test_approx_quartiles_have_rank_error_within_one_percent(spark, data_dir, orders):
    prices = defaultdict(list)
    for region, price in (
        orders.select("region", "price").dropna(subset="price").collect()
    ):
        prices[region].append(price)
    estimates = profiles.price_quartiles_approx(spark, data_dir).collect()
    assert {row.region for row in estimates} == prices.keys()
    for row in estimates:
        sorted_prices = sorted(prices[row.region])
        assert (row.value_count, row.min_price, row.max_price) == (
            len(sorted_prices),
            sorted_prices[0],
            sorted_prices[-1],
        )
        for estimate, quantile in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            min_rank = max(math.floor((quantile - 0.01) * len(sorted_prices)), 1)
            max_rank = min(
                math.ceil((quantile + 0.01) * len(sorted_prices)) + 1,
                len(sorted_prices),
            )
            assert (
                sorted_prices[min_rank - 1] <= estimate <= sorted_prices[max_rank - 1]
            )


def test_approx_distinct_buyers_are_within_five_percent(spark, data_dir, orders):
    buyers = defaultdict(list)
    for region, order_date, customer_id in orders.select(
        "region", "order_date", "customer_id"
    ).collect():
        buyers[region, order_date and order_date.replace(day=1)].append(customer_id)
    estimates = profiles.distinct_buyers_approx(spark, data_dir).collect()
    assert len(estimates) == len(buyers)
    for row in estimates:
        customer_ids = buyers[row.region, row.month_start]
        exact_count = len(set(customer_ids) - {None})
        assert row.order_rows == len(customer_ids)
        assert abs(row.buyers_estimate - exact_count) <= 0.05 * exact_count


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark, tmp_path):
    rows = [(None, 7 * i, *[None] * 7, "file") for i in range(9000)]
    baseline_df, duplicated_df = (
        profiles.distinct_buyers_approx(
            spark, write_tables(tmp_path / name, {"retail_orders": orders})
        )
        for name, orders in (("once", rows), ("twice", rows[::-1] + rows))
    )
    assert (
        baseline_df.first().buyers_estimate
        == duplicated_df.first().buyers_estimate
        == pytest.approx(9000, rel=0.05)
    )


def test_predicted_partition_sizes_match_actual_shuffle(spark, data_dir, orders):
    profile = profiles.partition_size_profile(spark, data_dir).collect()
    for layout, df in (
        ("as_stored", orders),
        ("by_region", orders.repartition(8, "region")),
    ):
        actual_sizes = Counter(
            row[0] for row in df.select(F.spark_partition_id()).collect()
        )
        assert {
            row.partition_id: row.row_count for row in profile if row.layout == layout
        } == actual_sizes
    salted_partitions = [row for row in profile if row.layout == "by_salted_region"]
    assert sum(row.row_share for row in salted_partitions) == pytest.approx(1)
    max_unsalted_share = max(
        row.row_share for row in profile if row.layout == "by_region"
    )
    assert max(row.row_share for row in salted_partitions) < max_unsalted_share


def test_layout_rewrites_preserve_rows_and_clustering(spark, awkward_dir):
    orders_df = read_table(spark, awkward_dir, "retail_orders")
    totals = tuple(
        orders_df.agg(F.count("*"), F.sum("quantity"), F.sum("price")).first()
    )
    layouts = {
        row.layout: row
        for row in storage.order_layout_rewrite(spark, awkward_dir).collect()
    }
    limits = {
        "even": (20, None),
        "fewer": (5, None),
        "by_key": (5, 0),
        "by_range": (5, 0),
    }
    assert layouts.keys() == limits.keys()
    for name, (max_files, split_values) in limits.items():
        assert 1 < layouts[name].file_count <= max_files
        assert tuple(layouts[name])[2:] == (split_values, *totals)


def test_synthetic_sales_match_expected_distributions(spark):
    sales = profiles.synthetic_sales_generate(
        spark, get_test_data_dir("sf0.01")
    ).collect()
    count = read_table(spark, get_test_data_dir("sf0.01"), "retail_orders").count()
    assert sorted(row.id for row in sales) == list(range(1, count + 1))
    uniform = [0.1] * 10
    skewed = [0.02, 0.82, *[0.02] * 8]
    bin_widths = {
        "region_id": 1,
        "skewed_region_id": 1,
        "customer_id": 10_000,
        "amount": 100,
    }
    for column, bin_width in bin_widths.items():
        histogram = Counter(row[column] // bin_width for row in sales)
        assert histogram.keys() == set(range(10))
        for bin_index, prob in enumerate(
            skewed if column == "skewed_region_id" else uniform
        ):
            assert abs(histogram[bin_index] - count * prob) <= 5 * math.sqrt(
                count * prob * (1 - prob)
            )
    assert (
        len({(row.region_id, row.amount % 10, row.customer_id % 10) for row in sales})
        == 1000
    )


def test_synthetic_sales_depend_on_seed_not_partitioning(spark, setting):
    baseline_rows = generate_sales(spark, 200, seed=3).collect()
    setting("spark.sql.shuffle.partitions", "3")
    assert_rows(generate_sales(spark, 500, seed=3).where("id <= 200"), baseline_rows)
    assert generate_sales(spark, 200, seed=4).collect() != baseline_rows
