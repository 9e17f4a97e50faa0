"""End-to-end CLI tests for file-based jobs, using synthetic input files."""

import json
from datetime import date
from unittest import mock

import pytest

from tests.awkward_data import ORDER_HEADER
from tests.support import assert_rows, read_csv_rows, write_files
from tillhouse.cli import main
from tillhouse.sources.api_clients import RecordedApi


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the captured stdout."""

    def run_command(command_line):
        main([arg.replace("~", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_reports_are_listed_shown_and_written(run, awkward_dir, stored):
    assert "top_products" in run("reports")
    assert "order_rows" in run(f"report revenue_daily --data-dir {awkward_dir}")
    run(f"report top_products --data-dir {awkward_dir} --output ~/top")
    assert stored("top").count() == 5


def test_build_warehouse_from_staging_is_idempotent(spark, run, tmp_path, stored):
    header = "order_id,order_date,customer_id,product_id,quantity"
    files = {
        "sales/a.csv": [header, "1,2024-03-09,7,1,2", "2,,7,9,1"],
        "customers/a.csv": ["customer_id,name,region", "7,Ann,", "7,Ann,", '7,Ann,""'],
        "products/a.csv": [
            "product_id,product_name,category,price",
            '1,"Desk, oak",Office,10.50',
        ],
    }
    write_files(tmp_path / "stage", files)
    for _ in range(2):
        assert "Desk, oak" in run("build-warehouse --stage ~/stage --warehouse ~/wh")
    assert [
        stored(f"wh/raw/{name}").count() for name in ("sales", "customers", "products")
    ] == [2, 3, 1]
    assert_rows(stored("wh/curated/dim_customer"), [(7, "Ann", None), (7, "Ann", "")])
    assert_rows(
        stored("wh/curated/dim_date"), [(date(2024, 3, 9), 2024, 3, 9), (None,) * 4]
    )
    assert_rows(spark.table("top_products"), [(1, "Desk, oak", 21)])
    assert_rows(stored("wh/reporting/top_products"), spark.table("top_products"))


def test_load_orders_accepts_config_file(run, tmp_path):
    write_files(
        tmp_path / "drop_folder",
        {"a.csv": [ORDER_HEADER, "1,,,,,,,"], "b.csv": [ORDER_HEADER, "1"]},
    )
    config = {
        key: str(tmp_path / key)
        for key in ("drop_folder", "raw_table", "orders_table", "audit_table")
    }
    (tmp_path / "loader.json").write_text(json.dumps(config))
    assert "field_count" in run("load-orders --config ~/loader.json --dry-run")
    assert "SUCCESS" in run("load-orders --config ~/loader.json")


def test_load_daily_loads_only_requested_days(run, tmp_path, stored):
    files = {
        f"orders_2025010{day}.csv": ["header", f"{day},1,1,1,2025-01-0{day}"]
        for day in (1, 2, 3)
    }
    write_files(tmp_path / "daily", files)
    run("load-daily --folder ~/daily --warehouse ~/wh --days 2025-01-01 2025-01-03")
    assert_rows(stored("wh/target/*").select("order_id"), [(1,), (3,)])


def test_clean_sales_partitions_by_run_and_appends(run, tmp_path, stored, caplog):
    command = "clean-sales --raw-folder ~/raw --processed-folder ~/done --table sales --warehouse ~/wh"
    write_files(tmp_path / "raw", {"a.csv.bak": ["x"]})
    with pytest.raises(FileNotFoundError):
        run(command)
    records = ["2024-01-01,1,2,2", "2024-01-01,1,2,2", "soon,1,2,2", "2024-01-01,x"]
    write_files(
        tmp_path / "raw",
        {"2024/a.csv": ["Order Date,Quantity,Price,Total Amount", *records]},
    )
    run(command)
    run(command)
    assert "read 4 rows, dropped 1 for bad dates, kept 1" in caplog.text
    assert len(list((tmp_path / "done").glob("run_id=*"))) == 2
    assert "REVENUE" in stored("wh/sales").columns and stored("wh/sales").count() == 2
    (tmp_path / "raw/copy.csv").write_bytes((tmp_path / "raw/2024/a.csv").read_bytes())
    run(f"{command} --across-files")
    assert stored("wh/sales").count() == 3


def test_enriched_orders_are_partitioned_by_category(run, tmp_path, stored, caplog):
    files = {
        "orders.csv": [
            "header",
            "1,7,1,2,1.50,2024-01-01 10:00:00,open",
            "2,7,9,1,1,,",
            "3,7,1,1,,,",
        ],
        "products.csv": ["header", "1,Pen,Office"],
        "customers.json": ['{"customer_id": 7, "city": "Åby"}'],
    }
    write_files(tmp_path, files)
    inputs = (
        "--orders ~/orders.csv --customers ~/customers.json --products ~/products.csv"
    )
    run(f"enrich-orders {inputs} --output ~/o")
    assert_rows(stored("o/category=Office").select("order_id", "city"), [(1, "ÅBY")])
    assert stored("o").count() == 2
    assert "worth 4.00" in caplog.text


def test_sales_are_converted_with_inferred_types(spark, run, tmp_path, caplog):
    write_files(
        tmp_path,
        {"sales.csv": ["Product Id,Order Date,Quantity,Price", "1,2024-01-01,3,0.10"]},
    )
    run("convert-sales --export ~/sales.csv --output ~/sales")
    assert [dtype for _, dtype in spark.table("sales").dtypes] == [
        "int",
        "date",
        "int",
        "double",
    ]
    assert "worth 0.30" in caplog.text


def test_load_customers_from_json_arrays_is_idempotent(run, tmp_path, stored):
    write_files(
        tmp_path / "in",
        {"a.json": ["[", '{"customer_id": 1, "signup_date": "soon"},', "{}]"]},
    )
    for _ in range(2):
        run("load-customers --folder ~/in --output ~/out")
    assert_rows(stored("out/customers"), [(1, None, None, None), (None,) * 4])


def test_gather_sources_tolerates_api_failure(run, awkward_dir, tmp_path, caplog):
    write_files(
        tmp_path,
        {"c.csv": ["header", '1,"",,,', "1,,,,"], "o.json": ['{"order_id": 1}', "{}"]},
    )
    with mock.patch.object(RecordedApi, "send", side_effect=ConnectionError):
        run(
            f"gather-sources --customers ~/c.csv --orders ~/o.json --data-dir {awkward_dir} --output ~/out"
        )
    (export_dir,) = (tmp_path / "out").glob("merged_*")
    assert {row["source"] for row in read_csv_rows(export_dir)} == {
        "db:transactions",
        "file:orders",
        "file:customers",
    }
    assert "'file:orders': 2, 'file:customers': 1}" in caplog.text


def test_monitoring_commands(run, awkward_dir, tmp_path):
    run(f"publish-weather --data-dir {awkward_dir} --output ~/weather")
    assert len(read_csv_rows(tmp_path / "weather/hourly")) == 3
    assert "freshness" in run(
        f"check-quality --data-dir {awkward_dir} --output ~/quality --now 2026-01-01"
    )
    assert "CRITICAL|      0" in run("count-log-levels --location ~/quality/logs")


def test_stream_orders_logs_start_file_count_and_end(run, tmp_path, caplog):
    write_files(
        tmp_path / "in", {"a.csv": [ORDER_HEADER, "1,,,,,,,"], "b.csv": [ORDER_HEADER]}
    )
    run("stream-orders --landing ~/in --output ~/out")
    assert all(event in caplog.text for event in ("started", "found 2 files", "ended"))


def test_ingest_api_reads_from_configured_urls(run, tmp_path, stored):
    responses = {
        "users/0": ['[{"id": 5}]'],
        "posts/1": ['[{"id": 8}]'],
        "comments/8": ['[{"id": 9}]'],
    }
    write_files(tmp_path / "site-1", responses)
    endpoints = ("/users", "/posts", "/comments")
    url_templates = {
        endpoint: f"file://{tmp_path}/site-{{site}}{endpoint}/{{arg}}"
        for endpoint in endpoints
    }
    config = {
        "sites": [1],
        "addresses": url_templates,
        "client": {"pause_seconds": 0, "tasks": 1},
    }
    (tmp_path / "api.json").write_text(json.dumps(config))
    run("ingest-api --config ~/api.json --output ~/out")
    assert_rows(stored("out/users").select("id"), [(5,)])
    assert_rows(stored("out/comments").select("post_id", "comment_id"), [(8, 9)])


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("build-mart", "reports/best_products"),
        ("build-star --period 2024-01-01 2025-12-31", "rejects/fact_sales"),
        ("load-documents", "order_lines"),
        ("screen-orders", "dead_letters"),
        ("stream-top-products", "ranking/*"),
        ("stream-alarms", "periods/*/slice=*"),
        ("stream-errors", "delivered"),
    ],
)
def test_data_dir_jobs_write_to_output_path(run, awkward_dir, stored, command, written):
    run(f"{command} --data-dir {awkward_dir} --output ~/out")
    assert stored(f"out/{written}").count() > 0
