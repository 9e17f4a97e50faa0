"""Test incremental loads for idempotency, failure recovery and late-arriving data."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import EDGE_CASE_FILE_NAMES, ORDER_HEADER, to_numbered_lines
from tests.support import assert_rows, stopped_at, write_files
from tillhouse.jobs.daily_orders import DailyOrderLoader
from tillhouse.jobs.high_water import IncrementalExtract, IncrementalReplica
from tillhouse.jobs.order_loader import LoaderConfig, OrderLoader
from tillhouse.jobs.revenue_summary import RevenueSummary
from tillhouse.jobs.staged_copy import CopyTarget, Stage
from tillhouse.operators.records import parse_records
from tillhouse.retail.order_files import ORDER_LAYOUT, ORDER_SCHEMA, skip_header
from tillhouse.sources.dataset import LINES_SCHEMA
from tillhouse.sources.file_sets import list_files
from tillhouse.sources.stored_tables import StateLog
from tillhouse.sources.text_files import read_lines


def build_order_file(*orders):
    return [
        ORDER_HEADER,
        *(
            f"{order_id},C1,{name},,,1,1,2025-01-0{day} 00:00:00"
            for order_id, name, day in orders
        ),
    ]


@pytest.fixture
def loader(spark, tmp_path):
    files = {
        "1.csv": build_order_file((1, "first", 1), (2, "first", 2)),
        "2.csv": build_order_file((1, "in a bad file", 9), ("x", "bad", 1)),
        "3.csv": build_order_file((1, "newer", 2), (2, "tied", 2)),
    }
    return OrderLoader(
        spark,
        LoaderConfig.under(write_files(tmp_path / "drop", files), str(tmp_path / "wh")),
    )


def test_dry_run_writes_nothing(loader, tmp_path):
    assert_rows(loader.validate(), [("2.csv", 3, "order_id", "bad_value", "x")])
    assert not (tmp_path / "wh").exists()


def test_failed_file_loads_after_correction(loader, tmp_path):
    audit_columns = ["run_no", "file_name", "status", "rows_loaded"]
    expected = [
        (1, "1.csv", "SUCCESS", 2),
        (1, "2.csv", "FAILED", 0),
        (1, "3.csv", "SUCCESS", 2),
    ]
    assert_rows(loader.run().select(*audit_columns), expected)
    write_files(tmp_path / "drop", {"2.csv": build_order_file((1, "mended", 9))})
    assert_rows(loader.run().select(*audit_columns), [(2, "2.csv", "SUCCESS", 1)])
    assert loader.run().count() == 0
    assert_rows(
        loader.orders.read().select("order_id", "customer_name"),
        [(1, "mended"), (2, "first")],
    )
    assert loader.raw.read().count() == 5


def test_files_with_edge_case_names_load_once_and_orphan_chunk_is_ignored(
    spark, tmp_path
):
    names = ["a.csv", *EDGE_CASE_FILE_NAMES]
    files = {name: build_order_file((n, name, 1)) for n, name in enumerate(names)} | {
        "a.csv.from-line-7": ["stray"]
    }
    loader = OrderLoader(
        spark,
        LoaderConfig.under(write_files(tmp_path / "drop", files), str(tmp_path / "wh")),
    )
    assert_rows(
        loader.run().select("file_name", "status"),
        [(name, "SUCCESS") for name in names],
    )
    assert_rows(
        loader.orders.read().select("order_id", "customer_name"), enumerate(names)
    )
    assert loader.run().count() == 0


def test_loader_recovers_from_failures_before_merge_and_audit(loader):
    with stopped_at(loader.orders, "merge"):
        loader.run()
    with stopped_at(loader.audit, "append"):
        loader.run()
    loader.run()
    assert_rows(
        loader.orders.read().select("order_id", "customer_name"),
        [(1, "newer"), (2, "first")],
    )
    assert (loader.raw.read().count(), loader.audit.read().count()) == (4, 3)


def test_bulk_and_incremental_daily_loads_match(spark, tmp_path):
    order_days_by_file_day = {1: [1, 2], 2: [2, 1], 3: [], 4: [3, 4, 4]}
    files = {
        f"orders_2025010{day}.csv": [
            "header",
            "0,,,,",
            *(f"{day},7,2,1.50,2025-01-0{d}" for d in order_days),
        ]
        for day, order_days in order_days_by_file_day.items()
    }
    input_dir = write_files(tmp_path / "daily", files)
    bulk_loader, incremental_loader = (
        DailyOrderLoader(spark, input_dir, str(tmp_path / name)) for name in "ab"
    )
    bulk_loader.load()
    assert incremental_loader.load([date(2025, 1, 1)]) == ["orders_20250101.csv"]
    with stopped_at(incremental_loader.history, "append"):
        incremental_loader.load()
    assert (
        incremental_loader.load([date(2025, 1, day) for day in (1, 2, 3)])
        == sorted(files)[1:3]
    )
    incremental_loader.load()
    assert incremental_loader.load() == []
    expected = [(1, 1), (1, 2), (4, 3), (4, 4), (4, 4)]
    for job in (bulk_loader, incremental_loader):
        assert_rows(
            job.target.read().select("order_id", F.dayofmonth("order_date")), expected
        )
        assert job.raw.read().count() == 11


def test_purge_removes_only_staged_copies_after_successful_load(spark, tmp_path):
    source_dir = write_files(
        tmp_path / "files", {"a.csv": ["header", "1", "", "1"], "b.csv": ["header"]}
    )
    stage = Stage(spark)
    target = CopyTarget(spark, str(tmp_path / "table"))
    stage.put(read_lines(spark, list_files(spark, source_dir)))
    with pytest.raises(FileNotFoundError):
        target.copy_from(stage, names=["c.csv"])
    with stopped_at(target.history, "append"):
        target.copy_from(stage, purge=True)
    assert len(stage.files()) == 2
    assert target.copy_from(stage, names=["a.csv"], purge=True) == (1, 2)
    assert stage.files().names == ["b.csv"]
    assert target.rows.read().count() == 2
    assert len(list_files(spark, source_dir)) == 2


def test_truncate_clears_rows_and_load_history_atomically(spark, table, tmp_path):
    stage = Stage(spark)
    target = CopyTarget(spark, str(tmp_path))
    stage.put(table(to_numbered_lines({"a.csv": ["header", "1"]}), LINES_SCHEMA))
    target.copy_from(stage)
    with stopped_at(StateLog, "add"):
        target.truncate()
    assert (target.copy_from(stage), target.rows.read().count()) == ((0, 0), 1)
    target.truncate()
    reopened = CopyTarget(spark, str(tmp_path))
    assert reopened.rows.read().count() == 0
    assert (reopened.copy_from(stage), reopened.rows.read().count()) == ((1, 1), 1)


def test_copy_supports_custom_record_parser(spark, table, tmp_path):
    def parse_orders(lines_df):
        return (
            parse_records(skip_header(lines_df), ORDER_LAYOUT)
            .where("is_valid")
            .select(*ORDER_LAYOUT.names)
        )

    stage = Stage(spark)
    target = CopyTarget(spark, str(tmp_path), ORDER_SCHEMA, parse_orders)
    stage.put(
        table(
            to_numbered_lines(
                {"a.csv": build_order_file((1, "Ann", 1), ("x", "bad", 1))}
            ),
            LINES_SCHEMA,
        )
    )
    assert target.copy_from(stage) == (1, 1)
    assert_rows(
        target.rows.read().select("order_id", "updated_at"), [(1, datetime(2025, 1, 1))]
    )


def test_watermark_advances_only_when_batch_is_committed(spark, table, tmp_path):
    schema = "id int, changed timestamp_ntz"
    initial_rows = [(1, datetime(2025, 1, 1, 0, 0, 0, 5)), (2, None)]
    updated_df = table(
        [*initial_rows, (3, datetime(2025, 1, 2)), (4, datetime(2024, 1, 1))], schema
    )

    def make_extract(name="ledger"):
        return IncrementalExtract(spark, str(tmp_path), name, schema, "changed")

    assert [
        make_extract().run(table(initial_rows, schema)).count() for _ in range(2)
    ] == [2, 0]
    with stopped_at(StateLog, "add"):
        make_extract().run(updated_df)
    make_extract().run(updated_df)
    assert_rows(
        make_extract().rows.read().select("run_no", "id"), [(1, 1), (1, 2), (3, 3)]
    )
    assert make_extract().run(updated_df, full=True).count() == 4
    assert make_extract("other").run(updated_df).count() == 4


def test_replica_loads_late_rows_within_lookback_window(spark, table, tmp_path):
    replica = IncrementalReplica(
        spark,
        str(tmp_path),
        "id int, changed timestamp_ntz",
        "id",
        "changed",
        timedelta(days=2),
    )
    source_rows = [(1, "2025-01-10 12:00")]
    replica.run(table(source_rows, "id int, changed string"))
    source_rows += [
        (1, "2025-01-20 00:00"),
        (2, "2025-01-08 12:01"),
        (3, "2025-01-08 12:00"),
        (4, "soon"),
    ]
    with stopped_at(StateLog, "add"):
        replica.run(table(source_rows, "id int, changed string"))
    replica.run(table(source_rows, "id int, changed string"))
    assert_rows(
        replica.rows.read(),
        [(1, datetime(2025, 1, 20)), (2, datetime(2025, 1, 8, 12, 1))],
    )


def test_summary_applies_each_batch_once_without_rescanning_facts(
    spark, table, tmp_path, monkeypatch
):
    schema = "order_id int, order_date date, customer_id int, product_id int, quantity int, status string"
    orders_df = table([(1, None, None, 7, 2, "open")], schema)
    products_df = table([(7, Decimal("1.25"))], "product_id int, price decimal(10,2)")
    job = RevenueSummary(spark, str(tmp_path), view="revenue_so_far")
    job.append(orders_df, products_df, "monday")
    monkeypatch.setattr(job.facts, "read", None)
    with stopped_at(job.summary, "replace"):
        job.append(orders_df, products_df, "tuesday")
    for batch_id in ("tuesday", "tuesday", "monday"):
        job.append(orders_df, products_df, batch_id)
    assert_rows(spark.table("revenue_so_far"), [(7, Decimal("5.00"), 2)])
    monkeypatch.undo()
    assert_rows(job.delete(F.col("status") == "cancelled"), [(7, Decimal("5.00"), 2)])

    with stopped_at(job.summary, "replace"):
        job.append(orders_df, products_df, "wednesday")
    job.delete(F.col("status") == "cancelled")
    assert_rows(
        job.append(orders_df, products_df, "wednesday"), [(7, Decimal("7.50"), 3)]
    )
    assert job.facts.read().count() == 3
