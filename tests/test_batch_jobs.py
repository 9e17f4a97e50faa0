"""Tests for the side outputs that batch jobs write in addition to the DataFrame they return."""

import json
from datetime import date
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    read_csv_rows,
    max_partition_fraction,
    get_physical_plan,
)
from tillhouse.jobs import file_layout
from tillhouse.jobs.constrained_star import load_star
from tillhouse.jobs.imputed_sales import export_imputed_sales
from tillhouse.jobs.json_loads import load_order_documents
from tillhouse.jobs.regional_leaders import report_regional_leaders
from tillhouse.jobs.sales_mart import build_sales_mart
from tillhouse.jobs.weather import publish_weather
from tillhouse.monitoring.errors import outbox, send_to_outbox, with_envelope
from tillhouse.monitoring.metrics import summarize_steps
from tillhouse.monitoring.run_monitor import metrics_table
from tillhouse.operators.ordering import descending
from tillhouse.sources.dataset import read_table


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.fixture
def orders(table):
    rows = [
        (1, 1, 1, date(2024, 1, 5), 1, Decimal(1000), "North"),
        (2, 1, 2, date(2025, 1, 5), None, Decimal(10), "North"),
        (3, 2, 1, date(2024, 2, 5), 2, Decimal(1000), "South"),
        (4, 9, 2, date(2023, 2, 5), 3, Decimal(100), "South"),
    ]
    columns = (
        "order_id int, customer_id int, product_id int, order_date date, quantity int"
    )
    return table(rows, f"{columns}, price decimal(10,2), region string")


@pytest.fixture
def customers(table):
    rows = [(1, "Ann", "East"), (2, "Bo", "West"), (None, "Cy", "West")]
    return table(rows, "customer_id int, name string, region string")


@pytest.fixture
def products(table):
    rows = [
        (1, "Desk", "Office"),
        (2, "Pen", "Office"),
        (3, "Kite", "Toys"),
        (3, "Kite", "Toys"),
    ]
    return table(rows, "product_id int, product_name string, category string")


def test_sales_mart_writes_reports(orders, customers, products, tmp_path, stored):
    build_sales_mart(orders, customers, products, str(tmp_path))
    assert_rows(
        stored("reports/revenue_per_region"),
        [("East", 1010), ("West", 2000), (None, 300)],
    )
    assert_rows(stored("reports/revenue_per_month"), [(1, 1010), (2, 2300)])
    assert_rows(stored("reports/best_products"), [(1, "Desk", 3000), (2, "Pen", 310)])
    expected = [(1, "Ann", 1010, 2), (2, "Bo", 2000, 1), (9, None, 300, 1)]
    assert_rows(stored("reports/customer_totals"), expected)
    assert_rows(stored("reports/unsold_products"), [(3, "Kite", "Toys")] * 2)
    null_counts = (
        stored("reports/missing_values")
        .where("has_nulls")
        .select("column_name", "null_count")
    )
    assert_rows(null_counts, [("customer_name", 1), ("region", 1), ("*", 2)])


def test_imputation_mean_is_computed_before_filtering_large_sales(
    orders, products, tmp_path, stored
):
    export_imputed_sales(orders, products, str(tmp_path))
    assert [row["sales_amount"] for row in read_csv_rows(tmp_path / "sales")] == [
        "1100.0",
        "1000.0",
        "300.0",
    ]
    assert_rows(
        stored("reports/sales_per_region"), [("North", 2100.0), ("South", 300.0)]
    )
    assert_rows(stored("reports/sales_per_category"), [("Office", 2400.0)])


def test_star_schema_load_writes_rejected_rows_with_reason(
    orders, customers, products, tmp_path, stored
):
    load_star(
        orders, customers, products, str(tmp_path), date(2024, 1, 1), date(2024, 12, 31)
    )
    assert [
        stored(name).count() for name in ("dim_customer", "dim_product", "dim_date")
    ] == [2, 2, 366]
    assert_rows(
        stored("fact_sales").select("order_id", "date_id"),
        [(1, 20240105), (3, 20240205)],
    )
    expected = [(2, "unknown_date"), (4, "unknown_customer")]
    assert_rows(stored("rejects/fact_sales").select("order_id", "verdict"), expected)
    assert_rows(stored("rejects/dim_customer").select("verdict"), [("null_key",)])
    assert_rows(
        stored("rejects/dim_product").select("verdict"), [("duplicate_key",)] * 2
    )


def test_regional_leaders_reports_top_regions_and_largest_orders(
    orders, customers, tmp_path
):
    reports = report_regional_leaders(orders, customers, str(tmp_path), count=1)
    assert_rows(reports["top_regions"], [("South", 2300, 1)])
    assert_rows(
        reports["largest_orders"].select("customer_id", "order_id"),
        [(1, 1), (2, 3), (9, 4)],
    )


def test_stores_valid_documents_and_quarantines_malformed_json(table, tmp_path, stored):
    # The truncated body is synthetic test data.
    valid_json = '{"gift":{"wrap":true},"items":[{"quantity":2}]}'
    truncated_json = '{"items": ['
    bodies = table([(1, valid_json), (2, truncated_json)], "doc_id bigint, body string")
    for _ in range(2):
        order_lines = load_order_documents(bodies, str(tmp_path))
    assert_rows(order_lines.select("doc_id", "quantity"), [(1, 2)])
    assert_rows(stored("raw_documents").select(F.to_json("document")), [(valid_json,)])
    assert_rows(stored("rejected_documents"), [(2, truncated_json)])


@pytest.mark.parametrize("single_file", [False, True])
def test_export_is_globally_sorted_in_filename_order(spark, tmp_path, single_file):
    file_layout.export_sorted(spark.range(9), descending("id"), str(tmp_path))
    file_layout.export_sorted(
        spark.range(500), descending("id"), str(tmp_path), single_file
    )
    assert read_csv_rows(tmp_path) == [
        {"position": str(n + 1), "id": str(499 - n)} for n in range(500)
    ]
    assert (len(list(tmp_path.glob("*.csv"))) == 1) == single_file


def test_inspect_layout_detects_values_spanning_multiple_files(spark, tmp_path):
    df = spark.range(300, numPartitions=1).withColumn(
        "kind", F.nullif(F.col("id") % 3, F.lit(0))
    )
    repartitioned = file_layout.write_repartitioned(df, str(tmp_path), 4)
    assert_rows(
        file_layout.inspect_layout(repartitioned, "kind", ["id"]),
        [(4, 3, 300, sum(range(300)))],
    )


@pytest.fixture
def small_pieces(monkeypatch):
    """Force chunked sorting by treating every output file as too large to sort in one task."""
    monkeypatch.setattr(file_layout, "SORTED_PIECE_BYTES", 1, raising=False)
    monkeypatch.setattr(file_layout, "MAX_PIECES", 12, raising=False)


@pytest.mark.parametrize(
    "write", [file_layout.write_by_key, file_layout.write_by_range]
)
def test_large_clustered_files_are_sorted_without_partition_skew(
    spark, tmp_path, monkeypatch, small_pieces, write
):
    skewed_key = F.expr(
        "CASE WHEN id % 2 = 0 THEN 150 WHEN id % 9 > 0 THEN id * 7 % 1000 END"
    )
    input_df = spark.range(6000, numPartitions=8).withColumn("value", skewed_key)
    partition_fractions = []
    original_sort = type(input_df).sortWithinPartitions

    def sort_spy(df, *sort_columns):
        partition_fractions.append(max_partition_fraction(df))
        return original_sort(df, *sort_columns)

    monkeypatch.setattr(type(input_df), "sortWithinPartitions", sort_spy)
    assert_rows(write(input_df, str(tmp_path), 3, "value"), input_df)
    files = [
        pq.read_table(file)["value"].fill_null(-1).to_pylist()
        for file in sorted(tmp_path.glob("*.parquet"))
    ]
    assert len(files) == 3 and all(values == sorted(values) for values in files)
    assert sum(len(set(values)) for values in files) == len(set().union(*files))
    if write is file_layout.write_by_range:
        assert all(lower[-1] < higher[0] for lower, higher in pairwise(files))
    assert max(partition_fractions) < 0.2


@pytest.mark.parametrize(
    "write", [file_layout.write_by_key, file_layout.write_by_range]
)
def test_chunked_sort_handles_null_or_empty_input_and_preserves_source(
    spark, tmp_path, small_pieces, write
):
    path = str(tmp_path / "my table")
    df = file_layout.write_repartitioned(
        spark.range(10).withColumn("value", F.lit(None).cast("string")), path, 2
    )
    assert_rows(write(df, str(tmp_path / "nulls"), 2, "value"), df)
    assert_rows(write(df.where("id < 0"), str(tmp_path / "empty"), 2, "value"), [])
    with pytest.raises(ValueError, match="another location"):
        write(df, path, 2, "value")
    assert df.count() == 10


def test_overwriting_source_path_raises(spark, tmp_path):
    path = str(tmp_path / "my table")
    repartitioned = file_layout.write_repartitioned(spark.range(10), path, 2)
    with pytest.raises(ValueError, match="another location"):
        file_layout.write_coalesced(repartitioned, path, 1)
    assert repartitioned.count() == 10


def test_bucketed_tables_join_without_a_shuffle(spark, tmp_path, no_broadcast):
    left, right = (
        file_layout.write_bucketed(
            spark.range(0, 60, step), str(tmp_path / name), 4, "id", name
        )
        for name, step in (("evens", 2), ("thirds", 3))
    )
    joined = left.join(right, "id")
    assert "Exchange" not in get_physical_plan(joined)
    assert_rows(joined, spark.range(0, 60, 6))


def run_weather_job(spark, tmp_path):
    steps = summarize_steps(metrics_table(spark, f"{tmp_path}/monitoring").read())
    (notification_path,) = (tmp_path / "monitoring/notices").glob("*.json")
    step_metrics = {
        row.step: (row.successes, row.failures, row.rows_loaded)
        for row in steps.collect()
    }
    return step_metrics, json.loads(notification_path.read_text())["outcome"]


def test_extract_is_retried_after_transient_failures(
    spark, awkward_dir, tmp_path, stored
):
    failures = [TimeoutError(), TimeoutError()]

    def extract():
        if failures:
            raise failures.pop()
        return read_table(spark, awkward_dir, "weather_payloads")

    publish_weather(spark, extract, str(tmp_path), pause_seconds=0)
    assert sorted(row["temp_c"] for row in read_csv_rows(tmp_path / "hourly")) == [
        "-3.0",
        "18.0",
        "18.5",
    ]
    assert_rows(
        stored("rejected_payloads").select("payload_id"), [(1,), (2,), (5,), (6,)]
    )
    steps = dict.fromkeys(["extract", "transform", "load"], (1, 0, None))
    assert run_weather_job(spark, tmp_path) == (steps | {"(run)": (1, 0, 3)}, "success")


def test_run_failure_is_recorded_and_reraised(spark, tmp_path):
    failures = [TimeoutError()] * 4

    def extract():
        raise failures.pop()

    with pytest.raises(TimeoutError):
        publish_weather(spark, extract, str(tmp_path), pause_seconds=0)
    assert len(failures) == 1
    assert run_weather_job(spark, tmp_path) == (
        dict.fromkeys(["extract", "(run)"], (0, 1, None)),
        "failure",
    )


def test_error_messages_round_trip_through_outbox(spark, awkward_dir, tmp_path):
    errors = read_table(spark, awkward_dir, "error_events")
    send_to_outbox(with_envelope(errors), str(tmp_path))
    errors_by_id = {row.message_id: row for row in errors.collect()}
    entries = outbox(spark, str(tmp_path)).read().collect()
    assert len(entries) == errors.count()
    for entry in entries:
        error = errors_by_id[entry.deduplication_id]
        severity = "ERROR" if error.severity is None else error.severity.upper()
        assert (entry.group_id, entry.attributes) == (
            error.source,
            (severity, error.source),
        )
        assert json.loads(entry.body) == {
            "message_id": error.message_id,
            "timestamp": f"{error.ts.isoformat(timespec='microseconds')}+00:00",
            "severity": severity,
            "source": error.source,
            "error_type": error.error_type,
            "error_message": error.error_message,
            "extra": (
                json.loads(error.extra) if "retries" in (error.extra or "") else {}
            ),
        }
