import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from tillhouse.operators.changes import upsert_newer
from tillhouse.sources.evolving_table import EvolvingTable
from tillhouse.sources.stored_tables import RangePartitionedTable, StoredTable

SCHEMA = "id int, status string"


@pytest.fixture
def stored(spark, table, tmp_path):
    orders = StoredTable(spark, str(tmp_path / "orders"), SCHEMA)
    orders.append(table([(1, "open"), (2, None), (3, "done")], SCHEMA))
    return orders


def test_append_fills_missing_columns_with_null_and_rejects_unknown_columns(
    stored, table
):
    assert_rows(stored.append(table([(4,)], "id int")), [(4, None)])
    with pytest.raises(ValueError, match="colour"):
        stored.append(table([(5, "red")], "id int, colour string"))


def test_append_with_same_label_overwrites_batch(stored, table):
    stored.append(table([(4, "first try")], SCHEMA), "batch-1")
    stored.append(table([(4, "second try")], SCHEMA), "batch-1")
    assert_rows(stored.read().where("id >= 3"), [(3, "done"), (4, "second try")])


def test_update_and_delete_skip_rows_where_predicate_is_null(stored):
    stored.update({"id": F.col("id") * 10}, where=F.col("status") != "done")
    assert_rows(
        stored.delete(where=F.col("status") == "done"), [(10, "open"), (2, None)]
    )


def test_update_and_delete_without_predicate_affect_all_rows(stored):
    snapshot_df = stored.read()
    assert_rows(stored.update({"status": "x"}), [(1, "x"), (2, "x"), (3, "x")])
    stored.delete()
    assert (stored.read().count(), snapshot_df.count()) == (0, 3)
    assert len(stored.superseded()) == 2


def test_writer_drops_only_its_own_superseded_writes(spark, stored, tmp_path):
    writer = StoredTable(spark, str(tmp_path / "orders"), SCHEMA)
    for status in ("a", "b", "c"):
        writer.update({"status": status})
    writer.drop_own_superseded()
    assert sorted(
        int(write_dir.name[:9]) for write_dir in (tmp_path / "orders").iterdir()
    ) == [1, 4]
    assert_rows(stored.read(), [(1, "c"), (2, "c"), (3, "c")])


def test_failed_update_leaves_table_unchanged(stored):
    original_rows = stored.read().collect()
    with pytest.raises(Exception, match="lost midway"):
        stored.update(
            {"status": F.raise_error(F.lit("lost midway"))}, where=F.col("id") == 3
        )
    assert_rows(stored.read(), original_rows)
    assert stored.delete(where=F.col("id") == 1).count() == 2


def test_merge_rewrites_only_affected_partitions(spark, table, tmp_path):
    partitioned_table = RangePartitionedTable(
        spark, str(tmp_path), SCHEMA, F.col("id"), span=10, slices=4
    )

    def upsert(target_df, changes_df):
        return target_df.join(changes_df, "id", "left_anti").unionByName(changes_df)

    partitioned_table.merge(
        table([(key, "old") for key in (1, 11, 41, -15, None)], SCHEMA), upsert
    )
    unaffected_files = {
        path for path in partitioned_table.read().inputFiles() if "slice=0" not in path
    }
    partitioned_table.merge(table([(1, "new"), (2, "new")], SCHEMA), upsert)
    partitioned_table.merge(table([], SCHEMA), upsert)
    assert len(unaffected_files) == 2 and unaffected_files < set(
        partitioned_table.read().inputFiles()
    )
    assert_rows(
        partitioned_table.read(),
        [(1, "new"), (2, "new"), *((key, "old") for key in (11, 41, -15, None))],
    )
    assert partitioned_table.superseded() == []
    partitioned_table.merge(table([(11, "new"), (-15, "new")], SCHEMA), upsert)
    (first_write,) = partitioned_table.superseded()
    assert "/000000001." in first_write


def test_single_upsert_matches_sequential_batch_merges(table):
    rng = random.Random(5)
    versions = [None, 1, 2, 3]
    initial_rows = {key: (key, rng.choice(versions), "stored") for key in range(60)}
    changes = [
        (
            rng.randrange(200),
            rng.choice(versions),
            f"{batch}{position}",
            batch,
            position,
        )
        for batch in "abcd"
        for position in range(150)
    ]
    expected = dict(initial_rows)
    for batch in "abcd":
        latest_by_key = {}
        for row in sorted(
            (row for row in changes if row[3] == batch), key=lambda row: -(row[1] or 0)
        ):
            latest_by_key.setdefault(row[0], row[:3])
        for key, incoming in latest_by_key.items():
            existing = expected.setdefault(key, incoming)
            if None not in (existing[1], incoming[1]) and incoming[1] > existing[1]:
                expected[key] = incoming

    schema = "key int, version int, origin string"
    upsert_args = (
        table(changes, f"{schema}, batch string, place int"),
        ["key"],
        "version",
        "batch",
        "place",
    )
    merged_df = upsert_newer(table(initial_rows.values(), schema), *upsert_args)
    assert_rows(merged_df, expected.values())
    assert_rows(upsert_newer(merged_df, *upsert_args), expected.values())


def test_schema_evolution_does_not_rewrite_data_files(spark, table, tmp_path):
    old_schema = "id int, price decimal(4,2), note string"
    orders = EvolvingTable.create(spark, str(tmp_path), old_schema)
    orders.append(table([(1, Decimal("9.50"), "dropped")], old_schema))
    files = set(tmp_path.rglob("*.parquet"))
    orders.alter(
        drop=["note"], rename={"price": "cost"}, widen={"cost": "decimal(9,3)"}
    )
    orders.alter(widen={"id": "bigint"}, add={"note": "string"})
    assert set(tmp_path.rglob("*.parquet")) == files

    reopened = EvolvingTable(spark, str(tmp_path))
    reopened.append(table([(2**40, "new")], "id bigint, note string"))
    assert_rows(reopened.read(), [(1, Decimal("9.500"), None), (2**40, None, "new")])


@pytest.mark.parametrize(
    "change",
    [
        {"widen": {"id": "smallint"}},
        {"widen": {"price": "decimal(4,3)"}},
        {"rename": {"price": "id"}},
        {"add": {"ID": "int"}},
        {"drop": ["absent"]},
    ],
)
def test_alter_rejects_lossy_or_invalid_schema_changes(spark, tmp_path, change):
    orders = EvolvingTable.create(spark, str(tmp_path), "id int, price decimal(4,2)")
    with pytest.raises(ValueError):
        orders.alter(**change)
    assert orders.read().columns == ["id", "price"]


def test_opening_missing_table_or_creating_existing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        EvolvingTable(spark, str(tmp_path))
    EvolvingTable.create(spark, str(tmp_path), SCHEMA)
    with pytest.raises(FileExistsError):
        EvolvingTable.create(spark, str(tmp_path), SCHEMA)
