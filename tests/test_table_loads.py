"""Tests for typed loads from a stage, partition backfills and publishing to catalog tables."""

from datetime import date
from unittest import mock

import pytest

from tests.awkward_data import ORDER_HEADER
from tests.support import SimulatedCrash, assert_rows, stopped_at, write_files
from tillhouse.cli import main
from tillhouse.jobs.backfill import PartitionedStore
from tillhouse.jobs.typed_copy import CopyAbortedError, TypedTable
from tillhouse.sources.catalog_tables import SESSION_CATALOG, publish_table
from tillhouse.sources.literals import as_schema

EXPECTED_REJECTS = [
    ("mixed.csv", 3, "3,,,,,x,,", "bad_value in quantity"),
    ("bad.csv", 2, "", "field_count"),
]
DATE_SCHEMA = "id int, day date"
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def stage(tmp_path):
    records = {
        "good.csv": ["1,,,,,,,"],
        "mixed.csv": ["2,,,,,,,", "3,,,,,x,,"],
        "bad.csv": [""],
        "empty.csv": [],
    }
    return write_files(
        tmp_path / "stage",
        {name: [ORDER_HEADER, *lines] for name, lines in records.items()},
    )


@pytest.fixture
def typed(spark, tmp_path):
    return TypedTable(spark, str(tmp_path / "table"), "order_csv")


def test_abort_mode_loads_nothing_until_invalid_files_are_fixed(typed, stage, tmp_path):
    with pytest.raises(CopyAbortedError, match="2 records"):
        typed.copy_from(stage)
    assert typed.rows.labels() == typed.history.labels() == set()
    assert_rows(typed.misfits.read(), EXPECTED_REJECTS)
    write_files(
        tmp_path / "stage",
        {"mixed.csv": [ORDER_HEADER, "2,,,,,,,"], "bad.csv": [ORDER_HEADER]},
    )
    main(
        f"copy-typed --stage {stage} --table {tmp_path}/table --format-name order_csv".split()
    )
    assert_rows(
        typed.rows.read().select("file_name", "order_id"),
        [("good.csv", 1), ("mixed.csv", 2)],
    )


@pytest.mark.parametrize(
    ("on_error", "mixed_loads"), [("skip_file", False), ("continue", True)]
)
def test_rerun_retries_only_failed_files(typed, stage, on_error, mixed_loads):
    expected_report = [
        ("good.csv", True, 1, 0),
        ("empty.csv", True, 0, 0),
        ("bad.csv", False, 0, 1),
    ]
    expected_report.append(("mixed.csv", mixed_loads, int(mixed_loads), 1))
    with stopped_at(typed.history, "append"):
        typed.copy_from(stage, on_error)
    assert_rows(typed.copy_from(stage, on_error), expected_report)
    assert_rows(
        typed.copy_from(stage, on_error), [row for row in expected_report if not row[1]]
    )
    assert_rows(typed.rows.read().select("order_id"), [(1,), (2,)][: 1 + mixed_loads])
    assert_rows(typed.misfits.read(), EXPECTED_REJECTS)


def test_backfill_rewrites_only_affected_partitions(spark, table, tmp_path):
    store = PartitionedStore(spark, str(tmp_path), as_schema(DATE_SCHEMA), "day")
    store.backfill(table([(1, MONDAY), (2, TUESDAY), (3, None)], DATE_SCHEMA), 1)
    unaffected_files = set(tmp_path.glob(f"day={TUESDAY}/*"))
    for _ in range(2):
        assert_rows(
            store.backfill(table([(1, MONDAY), (4, None)], DATE_SCHEMA), 2),
            [(MONDAY, 2), (None, 2)],
        )
    assert store.backfill(table([], DATE_SCHEMA), 3).count() == 0
    assert unaffected_files and unaffected_files == set(
        tmp_path.glob(f"day={TUESDAY}/*")
    )
    expected = [
        (1, MONDAY, 2),
        (1, MONDAY, 2),
        (2, TUESDAY, 1),
        (3, None, 2),
        (4, None, 2),
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("id", "day", "run_no"), expected
    )


def test_next_backfill_completes_interrupted_partition_overwrite(
    spark, table, tmp_path
):
    store = PartitionedStore(
        spark, str(tmp_path / "store"), as_schema(DATE_SCHEMA), "day"
    )
    store.backfill(table([(1, MONDAY)], DATE_SCHEMA), 1)
    with mock.patch.object(
        store, "_finish_pending", side_effect=[None, SimulatedCrash]
    ), pytest.raises(SimulatedCrash):
        store.backfill(table([(2, MONDAY)], DATE_SCHEMA), 2)
    table([(3, TUESDAY)], DATE_SCHEMA).write.parquet(str(tmp_path / "new"))
    main(
        f"backfill --delivery {tmp_path}/new --store {tmp_path}/store --column day --run-no 3".split()
    )
    assert_rows(store.read().select("id", "run_no"), [(1, 2), (2, 2), (3, 3)])


def test_publish_table_matches_columns_by_name(spark, table, tmp_path, caplog):
    def publish(rows, schema, mode="append"):
        return publish_table(
            table(rows, schema), SESSION_CATALOG, "shop", "notes", mode
        )[1:]

    assert publish([(1, ""), (1, "")], "id int, note string") == (0, 2)
    assert publish([(" é", 2)], "Note string, ID int") == (2, 1)
    with pytest.raises(ValueError, match="COLOUR"):
        publish([("red",)], "colour string", "overwrite")
    assert "failed" in caplog.text
    published_df = spark.sql("SELECT * FROM SHOP.NOTES")
    assert published_df.columns == ["ID", "NOTE"]
    assert_rows(published_df, [(1, ""), (1, ""), (2, " é")])
    assert publish([], "id int", "overwrite") == (3, 0)
    table([(7,)], "id int").write.parquet(str(tmp_path / "rows"))
    main(f"publish-table --rows {tmp_path}/rows --schema shop --table notes".split())
    assert_rows(spark.table("shop.notes"), [(7, None)])
