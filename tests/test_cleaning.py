from datetime import date

import pytest

from tests.awkward_data import NAN, to_numbered_lines
from tests.support import assert_rows
from tillhouse.operators import cleaning
from tillhouse.operators.cleaning import NameCollisionError
from tillhouse.operators.headers import align_by_header, read_inferred
from tillhouse.operators.profiling import value_counts
from tillhouse.sources.dataset import LINES_SCHEMA


def test_normalizes_column_names_and_raises_on_collision(table):
    df = table([(1, 2, 3)], "a int, b int, c int")
    normalized = cleaning.normalize_names(df.toDF(" Lot  Id", "Ship-To", "Pay(Net)"))
    assert normalized.columns == ["lot_id", "ship_to", "paynet"]
    assert cleaning.select_existing(
        normalized, ["paynet", "absent", "lot_id"]
    ).columns == ["paynet", "lot_id"]
    with pytest.raises(NameCollisionError, match="lot_id"):
        cleaning.normalize_names(df.toDF("Lot Id", "lot-id", "other"))


def test_flatten_structs_prefixes_fields_with_parent_name(table):
    schema = "name string, firm struct<name: string, seat: struct<`zip.code`: int>>"
    flattened = cleaning.flatten_structs(
        table([("a", ("b", (7,))), ("c", None)], schema)
    )
    assert flattened.columns == ["name", "firm_name", "firm_seat_zip.code"]
    assert_rows(flattened, [("a", "b", 7), ("c", None, None)])
    with pytest.raises(NameCollisionError):
        cleaning.flatten_structs(table([], "a_b int, a struct<b: int>"))


@pytest.mark.parametrize(
    ("how", "columns", "kept"),
    [("any", None, 1), ("all", None, 3), ("any", ["text"], 2)],
)
def test_drops_rows_with_missing_values(table, how, columns, kept):
    df = table(
        [("", 1.0), (None, 1.0), ("x", NAN), (None, NAN), (None, None)],
        "text string, pay double",
    )
    assert cleaning.drop_missing(df, how, columns).count() == kept


def test_imputes_null_and_nan_with_mean(table):
    filled = cleaning.fill_with_mean(
        table([(1.0,), (4.0,), (None,), (NAN,)], "pay double"), "pay"
    )
    assert_rows(filled, [(1.0, False), (4.0, False), (2.5, True), (2.5, True)])


def test_unparseable_values_are_coerced_to_null(table):
    df = table([("7", "2024-01-31"), ("seven", "soon")], "n string, day string")
    coerced = cleaning.coerce_types(df, {"n": "int", "day": "date"})
    assert_rows(coerced, [(7, date(2024, 1, 31)), (None, None)])


def test_value_counts_sorts_descending_and_excludes_nulls(table):
    counts = value_counts(
        table([(v,) for v in ["b", None, "c", "a", "c", None, None]], "v string"), "v"
    )
    assert counts.collect() == [("c", 2), ("a", 1), ("b", 1)]


def test_aligns_columns_by_header_per_file(table):
    files = {
        "1.csv": ["a,b", "1,2"],
        "2.csv": [" B ,c,A,a", "3,x,4,5", "6"],
        "3.csv": ["b", " "],
    }
    aligned = align_by_header(table(to_numbered_lines(files), LINES_SCHEMA), ["a", "b"])
    expected = [
        ("1.csv", "1", "2"),
        ("2.csv", "4", "3"),
        ("2.csv", None, "6"),
        ("3.csv", None, None),
    ]
    assert_rows(aligned, expected)


def test_infers_schema_and_raises_on_column_name_collision(table):
    files = {
        "good.csv": ["Lot Id,Pay(Net),Start-Day,Note", "1,2,2024-01-31,", " 2 ,2.5,,x"],
        "clash.csv": ["Lot Id,lot-id", "1,2"],
    }
    lines = table(to_numbered_lines(files), LINES_SCHEMA)
    typed = read_inferred(lines, "good.csv")
    assert (
        typed.schema.simpleString()
        == "struct<lot_id:bigint,paynet:double,start_day:date,note:string>"
    )
    assert_rows(typed, [(1, 2.0, date(2024, 1, 31), None), (2, 2.5, None, "x")])
    with pytest.raises(NameCollisionError):
        read_inferred(lines, "clash.csv")
