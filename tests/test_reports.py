"""Test registered reports against their reference SQL and check the physical plans of key reports."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_test_data_dir, get_physical_plan
from tillhouse.operators.skew import hot_keys
from tillhouse.plans.catalog import reports
from tillhouse.sources.dataset import read_table

REPORTS = reports()
REPORT_SQL = {
    name: statement
    for name, report in REPORTS.items()
    if (
        statement := getattr(
            sys.modules[report.__module__], f"{name.upper()}_SQL", None
        )
    )
}

# Free text, generated IDs and run timestamps. Their values are covered by the job-level tests.
NON_NULL_ONLY_COLUMNS = {
    "quality_rule_suite": ["detail"],
    "order_dead_letters": ["message_id"],
    "error_envelope_publish": ["body"],
    "weather_hourly_load": ["run_at"],
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

CUSTOMER_KEYED_REPORTS = [
    "customer_order_neighbours",
    "customer_product_units",
    "customer_running_totals",
    "order_dead_letters",
    "sales_mart_build",
    "star_constrained_load",
]
EMPTY_INPUT_REPORTS = [
    "api_paged_posts",
    "calendar_dimension",
    "completed_order_totals",
    "join_cardinality_audit",
    "matrix_axis_totals",
    "null_profile",
    "numeric_profile",
    "order_filter_lookup",
    "quality_sla_checks",
    "revenue_by_dimension",
    "stream_top_products",
    "table_save_modes",
]
CASES = {
    "given": REPORT_SQL,
    "awkward": REPORT_SQL,
    "hot": CUSTOMER_KEYED_REPORTS,
    "empty": EMPTY_INPUT_REPORTS,
}


@pytest.fixture(scope="module")
def situations(spark, awkward_dir, empty_dir):
    """Return the Spark session and data directory for each test scenario."""

    def create_large_scale_session(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        return session

    return {
        "given": (spark, get_test_data_dir("sf0.001")),
        "awkward": (create_large_scale_session(8), awkward_dir),
        "hot": (create_large_scale_session(24), get_test_data_dir("sf0.01")),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def comparisons(request, situations):
    """Return a future for each selected case. Cases run concurrently because each leaves most cores idle."""

    def verify_report(name, session, data_dir):
        report_df = REPORTS[name](session, data_dir)
        assert_matches_sql(
            report_df, REPORT_SQL[name], data_dir, NON_NULL_ONLY_COLUMNS.get(name, ())
        )
        return get_physical_plan(report_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["data"], case["name"]): pool.submit(
                verify_report, case["name"], *situations[case["data"]]
            )
            for case in selected_cases
        }


@pytest.mark.parametrize(
    ("data", "name"), [(data, name) for data in CASES for name in CASES[data]]
)
def test_report_matches_reference_sql_and_has_scalable_plan(comparisons, data, name):
    plan = comparisons[data, name].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert name.startswith("user_") or not (
        "EvalPython" in plan or "MapInArrow" in plan
    )


def test_skewed_scenario_has_hot_customer_key(situations):
    assert (
        hot_keys(read_table(*situations["hot"], "retail_orders"), "customer_id")
        is not None
    )


def test_only_estimates_and_physical_layouts_lack_reference_sql():
    assert REPORTS.keys() - REPORT_SQL.keys() == {
        "distinct_buyers_approx",
        "price_quartiles_approx",
        "synthetic_sales_generate",
        "partition_size_profile",
        "order_layout_rewrite",
    }


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("top_products", "TakeOrderedAndProject"),
        ("top_products", "ReadSchema: struct<product_id:bigint,quantity:int>"),
        ("largest_orders_per_customer", "row_number(), 3, Partial"),
        ("order_filter_lookup", "EqualTo(customer_id,"),
        ("partitioned_store_month_read", "PartitionFilters: [isnotnull(month"),
        ("weather_series_summary", "hourly:struct<temperature_2m:array<double>>>"),
    ],
)
def test_plan_applies_pushdown_and_pruning(spark, setting, name, step):
    setting("spark.sql.maxMetadataStringLength", "1000")
    assert step in get_physical_plan(REPORTS[name](spark, get_test_data_dir("sf0.001")))
