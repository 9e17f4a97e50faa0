"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import EDGE_CASE_FILE_NAMES, ORDER_HEADER
from tests.support import assert_matches_sql, assert_rows, write_files
from tillhouse.plans import streams
from tillhouse.sources.dataset import SCHEMAS, read_table, stream_table
from tillhouse.streaming.error_delivery import ErrorDelivery
from tillhouse.streaming.failure_alarms import FailureAlarms
from tillhouse.streaming.order_files import OrderIngest, OrderUpsert
from tillhouse.streaming.top_products import LiveTopProducts


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def lose_last_commit(tmp_path):
    """Simulate a crash after the last micro-batch was written but before its checkpoint commit."""

    def delete_last_commit():
        commits_dir = tmp_path / "out/progress/commits"
        last_batch_id = max(
            int(entry.name)
            for entry in commits_dir.glob("[0-9]*")
            if entry.name.isdigit()
        )
        for entry in (
            *commits_dir.glob(f"{last_batch_id}*"),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ):
            entry.unlink()

    return delete_last_commit


@pytest.fixture
def arrive(spark, tmp_path):
    """Append a Parquet file to a table and return the table as a stream with one file per micro-batch."""

    def append_and_stream(table_name, df):
        df.coalesce(1).write.parquet(f"{tmp_path}/{table_name}.parquet", mode="append")
        return stream_table(spark, str(tmp_path), table_name, files_per_batch=1)

    return append_and_stream


@pytest.fixture
def halves(spark, table, awkward_dir):
    def split_table(table_name):
        rows = read_table(spark, awkward_dir, table_name).collect()
        return [table(rows[start::2], SCHEMAS[table_name]) for start in (0, 1)]

    return split_table


def build_order_line(order_id, customer_name, day):
    return f"{order_id},C1,{customer_name},,,1,1,2025-01-0{day} 00:00:00"


def test_files_are_ingested_exactly_once(spark, tmp_path, output, lose_last_commit):
    landing_dir = write_files(
        tmp_path / "in",
        {"a.csv": [ORDER_HEADER, build_order_line(1, '"x, y"', 1), "bad"]},
    )
    OrderIngest(spark, landing_dir, output).run()
    lose_last_commit()
    duplicate_lines = [
        ORDER_HEADER,
        build_order_line(2, "z", 1),
        build_order_line(2, "z", 1),
    ]
    write_files(
        tmp_path / "in", {"b.csv": duplicate_lines, "c.csv.tmp": duplicate_lines}
    )
    restarted = OrderIngest(spark, landing_dir, output)
    restarted.run()
    loaded_df = restarted.records.read().select("file_name", "customer_name")
    assert_rows(loaded_df, [("a.csv", "x, y"), ("b.csv", "z"), ("b.csv", "z")])
    assert_rows(restarted.rejects.read(), [("a.csv", 3, "bad")])


def test_files_with_edge_case_names_are_ingested_once(spark, tmp_path, output):
    files = {
        name: [ORDER_HEADER, build_order_line(n, "x", 1)]
        for n, name in enumerate(EDGE_CASE_FILE_NAMES)
    }
    ignored_files = {"part-0.txt": ["stray"] * 2, "_b.csv.from-line-7": ["stray"] * 2}
    stream = OrderIngest(
        spark, write_files(tmp_path / "in", files | ignored_files), output
    )
    stream.run()
    stream.run()
    assert_rows(
        stream.records.read().select("order_id", "file_name"),
        enumerate(EDGE_CASE_FILE_NAMES),
    )
    assert stream.rejects.read().count() == 0


def test_upsert_breaks_ties_by_file_name_regardless_of_arrival_order(
    spark, tmp_path, output, lose_last_commit
):
    landing_dir = write_files(
        tmp_path / "in",
        {
            "b.csv": [
                ORDER_HEADER,
                build_order_line(1, "b", 1),
                build_order_line(2, "b", 5),
            ]
        },
    )
    OrderUpsert(spark, landing_dir, output).run()
    lose_last_commit()
    late_lines = [
        ORDER_HEADER,
        build_order_line(1, "a", 1),
        build_order_line(1, "a again", 1),
        build_order_line(2, "a", 4),
        "3,,,,,,,",
    ]
    write_files(tmp_path / "in", {"a.csv": late_lines})
    restarted = OrderUpsert(spark, landing_dir, output)
    restarted.run()
    assert_rows(
        restarted.orders.read().select("order_id", "customer_name"),
        [(1, "a"), (2, "b")],
    )
    assert restarted.rejects.read().count() == 1


def test_stream_retains_at_most_two_versions_per_partition(spark, tmp_path, output):
    files = {
        f"{day}.csv": [ORDER_HEADER, build_order_line(1, f"day {day}", day)]
        for day in (1, 2, 3)
    }
    stream = OrderUpsert(spark, write_files(tmp_path / "in", files), output)
    stream.run(files_per_batch=1)
    assert sorted(
        int(write_dir.name[:9]) for write_dir in (tmp_path / "out/orders").iterdir()
    ) == [2, 3]
    assert_rows(stream.orders.read().select("customer_name"), [("day 3",)])


def test_top_products_resume_from_stored_totals(
    spark, awkward_dir, output, arrive, halves, lose_last_commit
):
    products_df = read_table(spark, awkward_dir, "retail_products")
    for batch_df in halves("retail_orders"):
        stream = LiveTopProducts(spark, output)
        stream.run(arrive("retail_orders", batch_df), products_df)
        assert stream.ranking.read().count() == 5
        lose_last_commit()
    assert_matches_sql(
        stream.ranking.read(), streams.STREAM_TOP_PRODUCTS_SQL, awkward_dir
    )


def test_alarms_handle_late_data_and_restarts(
    spark, awkward_dir, output, arrive, halves, lose_last_commit
):
    for batch_df in halves("job_metrics"):
        FailureAlarms(spark, output).run(arrive("job_metrics", batch_df))
        lose_last_commit()
    assert_matches_sql(
        FailureAlarms(spark, output).alarms(),
        streams.STREAM_FAILURE_ALARM_SQL,
        awkward_dir,
    )


def test_errors_are_delivered_once(
    spark, awkward_dir, tmp_path, output, arrive, halves, lose_last_commit
):
    for batch_df in halves("error_events"):
        ErrorDelivery(spark, output).run(arrive("error_events", batch_df))
        lose_last_commit()
    assert_matches_sql(
        ErrorDelivery(spark, output).delivered(),
        streams.STREAM_ERROR_DEDUP_SQL,
        awkward_dir,
    )
    assert (tmp_path / "out/delivered/source=job").is_dir()


def test_watermark_drops_late_messages(spark, table, output, arrive):
    stream = ErrorDelivery(spark, output, horizon="1 day")
    for days in ([20], [20, 21], [1, 21, 22]):
        events = [
            (f"m{day}", datetime(2025, 1, day), None, "job", "T", None, None)
            for day in days
        ]
        stream.run(arrive("error_events", table(events, SCHEMAS["error_events"])))
    assert_rows(stream.delivered().select(F.dayofmonth("ts")), [(20,), (21,), (22,)])


def test_watermark_closes_old_alarm_windows(spark, table, output, arrive):
    stream = FailureAlarms(spark, output, horizon="1 day")
    for days in ([9], [20], [9, 20]):
        metrics = [
            ("job", "load_failure", 1.0, None, *[datetime(2025, 3, day, 2, 31)] * 2)
            for day in days
        ]
        stream.run(arrive("job_metrics", table(metrics, SCHEMAS["job_metrics"])))
    expected = [(datetime(2025, 3, 9, 2, 30), 1.0), (datetime(2025, 3, 20, 2, 30), 2.0)]
    assert_rows(stream.alarms().select("period_start", "failures"), expected)
