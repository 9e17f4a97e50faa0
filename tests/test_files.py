"""Round-trip tests for text, CSV, JSON and Parquet readers and writers."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tests.awkward_data import EDGE_CASE_FILE_NAMES, TEXTS, to_numbered_lines
from tests.support import assert_rows, write_files
from tillhouse.functions.json_values import integer_at
from tillhouse.sources.csv_files import PLAIN_CSV, CsvFormat
from tillhouse.sources.dataset import LINES_SCHEMA
from tillhouse.sources.file_sets import list_files
from tillhouse.sources.json_files import read_documents, read_records, write_records
from tillhouse.sources.parquet_files import publish, save_and_count
from tillhouse.sources.text_files import read_lines, write_lines


def test_lines_are_numbered_across_file_splits(spark, tmp_path, setting, no_broadcast):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    files = {
        "big.log": [f"line {n}" if n % 7 else "" for n in range(1500)],
        "sub dir/a+[b].log": ["x"],
    }
    extra_files = {
        "other.txt": ["y"],
        "empty.log": [],
        "unfinished.log.from-line-11": ["z"],
    }
    input_dir = write_files(tmp_path / "with space", {**files, **extra_files})
    file_set = list_files(spark, input_dir, ".log")
    assert file_set.names == ["big.log", "empty.log", "sub dir/a+[b].log"]
    assert_rows(read_lines(spark, file_set), to_numbered_lines(files))


def test_large_file_is_written_in_chunks_and_read_as_one_file(spark, table, tmp_path):
    lines = to_numbered_lines(
        {"a/big.csv": ["n", *map(str, range(24))], "small.csv": ["n", "7"]}
    )
    write_lines(table(lines, LINES_SCHEMA), str(tmp_path), piece_lines=10)
    file_set = list_files(spark, str(tmp_path), ".csv")
    assert Counter(chunk.file_name for chunk in file_set.pieces) == {
        "a/big.csv": 3,
        "small.csv": 1,
    }
    assert_rows(read_lines(spark, file_set), lines)
    records_df = PLAIN_CSV.read_tagged(file_set, "n int", "file")
    assert_rows(records_df, [*((n, "a/big.csv") for n in range(24)), (7, "small.csv")])


def test_write_lines_prevents_overwrite_and_path_traversal(spark, table, tmp_path):
    output_dir = write_files(tmp_path / "drop", {"a.csv": ["kept"]})
    with pytest.raises(FileExistsError):
        write_lines(table([("a.csv", 1, "new")], LINES_SCHEMA), output_dir)
    write_lines(table([("../b.csv", 1, "new")], LINES_SCHEMA), output_dir)
    with pytest.raises(FileExistsError):
        write_lines(table([("../b.csv", 1, "newer")], LINES_SCHEMA), output_dir)
    assert_rows(
        read_lines(spark, list_files(spark, output_dir)),
        [("a.csv", 1, "kept"), ("../b.csv", 1, "new")],
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["drop"]


@pytest.mark.parametrize("staged", [False, True])
def test_files_with_edge_case_names_are_not_dropped_or_merged(
    spark, table, tmp_path, staged
):
    files = {
        name: ["n", str(n)]
        for n, name in enumerate(["a.csv", "_é:%41@7.csv", *EDGE_CASE_FILE_NAMES])
    }
    all_files = files | {"a.csv.from-line-7": ["stray"]}
    if staged:
        write_lines(table(to_numbered_lines(all_files), LINES_SCHEMA), str(tmp_path))
    else:
        write_files(tmp_path, all_files)
    file_set = list_files(spark, str(tmp_path), ".csv")
    assert_rows(read_lines(spark, file_set), to_numbered_lines(files))
    assert_rows(PLAIN_CSV.read_tagged(file_set, "n int", "file"), enumerate(files))


@pytest.mark.parametrize(
    "options", [{}, {"delimiter": "|", "compression": "gzip", "header": False}]
)
def test_csv_round_trip_preserves_values(spark, table, tmp_path, options):
    csv_format = CsvFormat(multi_line=True, **options)
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    df = table(
        [(text, timestamp, text) for text in TEXTS],
        "first string, at timestamp_ntz, last string",
    )
    csv_format.write(df, str(tmp_path))
    assert_rows(csv_format.read(spark, str(tmp_path), df.schema), df)


def test_csv_infers_schema_and_reads_empty_strings_as_null(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": ["n,day,note", '1,2024-01-31,""', "2,,x"]}
    )
    df = CsvFormat(empty_text_is_null=True).read(spark, input_dir)
    assert df.schema.simpleString() == "struct<n:int,day:date,note:string>"
    assert_rows(df.select("n", "note"), [(1, None), (2, "x")])


@pytest.mark.parametrize("arrays", [False, True])
def test_json_is_read_as_typed_records_or_documents(spark, tmp_path, arrays):
    first = '{"customer": {"id": 1}}'
    second = '{"customer": {"id": 2}, "extra": true}'
    input_dir = write_files(
        tmp_path,
        {"a.json": ["[", first + ",", second, "]"] if arrays else [first, second]},
    )
    assert_rows(
        read_records(spark, input_dir, arrays=arrays).select("customer.id"),
        [(1,), (2,)],
    )
    documents_df = read_documents(spark, input_dir, arrays)
    assert_rows(
        documents_df.select(integer_at("document", "$.customer.id")), [(1,), (2,)]
    )


def test_json_round_trip_preserves_values(spark, table, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    df = table(
        [(None, None), *((text, timestamp) for text in TEXTS)],
        "text string, at timestamp_ntz",
    )
    write_records(df, str(tmp_path))
    assert_rows(read_records(spark, str(tmp_path), df.schema), df)


def test_malformed_json_error_includes_file_name(spark, tmp_path):
    # The truncated JSON is synthetic test data.
    input_dir = write_files(tmp_path, {"cut.json": ['[{"id": 1},']})
    with pytest.raises(PySparkException, match="cut.json"):
        read_documents(spark, input_dir, arrays=True).collect()


def test_publish_overwrites_all_partitions_and_preserves_null_keys(
    table, tmp_path, setting
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    publish(table([("old", 0)], "kind string, n int"), str(tmp_path), folder_per="kind")
    rows = [("007", 1), ("a/b", 2), (None, 3)]
    assert_rows(
        publish(table(rows, "kind string, n int"), str(tmp_path), folder_per="kind"),
        rows,
    )
    assert len(list(tmp_path.glob("kind=*"))) == 3


@pytest.mark.parametrize("write", [publish, PLAIN_CSV.write, write_records])
def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path, write):
    write_files(tmp_path, {"notes.txt": ["kept"]})
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "kept\n"


def test_ignore_and_error_save_modes_leave_existing_data_unchanged(
    spark, table, tmp_path
):
    path = tmp_path / "t"
    new_df = table([(2,), (3,)], "id int")
    assert (
        save_and_count(table([(1,)], "id int"), str(path), "ignore").outcome
        == "created"
    )
    original_files = sorted(path.iterdir())
    assert save_and_count(new_df, str(path), "ignore") == ("ignore", "skipped", 0, 1)
    assert save_and_count(new_df, str(path), "error") == ("error", "refused", 0, 1)
    assert sorted(path.iterdir()) == original_files
    assert spark.read.parquet(str(path)).columns == ["ID"]
