import statistics

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import DOUBLE_UNSAFE_INT
from tests.support import assert_rows, read_csv_rows
from tillhouse.jobs.mark_sheets import grade_sheets
from tillhouse.operators import user_code
from tillhouse.operators.user_code import (
    Reducer,
    apply_to_row,
    apply_to_value,
    expand_rows,
    reduce_groups,
)


@pytest.fixture
def groups(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 5 + DOUBLE_UNSAFE_INT)
    value = F.when(key.isNull() | (key != DOUBLE_UNSAFE_INT), F.col("id"))
    return spark.range(3000, numPartitions=3).select(
        key.alias("key"), value.alias("value")
    )


def test_udfs_receive_exact_bigints_and_nulls_as_none(table):
    df = table([(DOUBLE_UNSAFE_INT, "a"), (None, None)], "id bigint, tag string")
    result_df = df.select(
        apply_to_value(
            lambda number: -1 if number is None else number + 1, "id", "bigint"
        ),
        apply_to_row(lambda row: f"{row['tag']}{row['id']}", df.columns, "string"),
    )
    assert_rows(
        result_df, [(DOUBLE_UNSAFE_INT + 1, f"a{DOUBLE_UNSAFE_INT}"), (-1, "NoneNone")]
    )


def test_expand_rows_handles_empty_and_multi_batch_output(table):
    df = table([("none", 0), ("many", 25_000), (None, 1)], "tag string, size int")
    expanded_df = expand_rows(df, "size", range, "int")
    assert_rows(
        expanded_df, [*(("many", n + 1, n) for n in range(25_000)), (None, 1, 0)]
    )


@pytest.mark.parametrize("groups_in_memory", [2, 100])
def test_partial_aggregates_are_merged_across_batches_and_tasks(
    groups, setting, monkeypatch, groups_in_memory
):
    monkeypatch.setattr(user_code, "GROUPS_IN_MEMORY", groups_in_memory)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    reducers = {
        "most": Reducer(max, "bigint", merge=max),
        "size": Reducer(len, "bigint", merge=sum),
    }
    value_count = F.count("value")
    expected_df = groups.groupBy("key").agg(
        value_count, F.max("value"), F.nullif(value_count, F.lit(0))
    )
    assert_rows(reduce_groups(groups, ["key"], "value", reducers), expected_df)


def test_single_column_can_be_expanded_and_reduced(spark):
    expanded_df = expand_rows(spark.range(5), "id", range, "int")
    assert_rows(
        reduce_groups(expanded_df, [], "value", {"total": Reducer(sum, "int", sum)}),
        [(10, 10)],
    )


def test_reducer_without_merge_receives_entire_group(groups):
    reducers = {"middle": Reducer(statistics.median, "double")}
    expected_df = groups.groupBy("key").agg(F.count("value"), F.median("value"))
    assert_rows(reduce_groups(groups, ["key"], "value", reducers), expected_df)


def test_reducer_without_merge_streams_large_group(spark):
    num_rows = 5_000_001
    reducers = {
        "total": Reducer(sum, "bigint"),
        "any": Reducer(any, "boolean"),
        "top": Reducer(max, "int", max),
    }
    assert_rows(
        reduce_groups(spark.range(num_rows), [], "id", reducers),
        [(num_rows, sum(range(num_rows)), True, num_rows - 1)],
    )


def test_graded_sheets_are_exported(table, tmp_path):
    sheets_df = table([(1, 89, 91), (2, 50, 61)], "id int, art int, music int")
    graded_df = grade_sheets(
        sheets_df,
        ["art", "music"],
        lambda average: "A" if average >= 90 else "F",
        lambda sheet: "Pass" if sheet["art"] > 60 else "Fail",
        str(tmp_path / "grades"),
    )
    assert_rows(
        graded_df,
        [
            (1, 89, 91, 180, 90.0, "A", 1, "Pass"),
            (2, 50, 61, 111, 55.5, "F", None, "Fail"),
        ],
    )
    assert sorted(row["grade"] for row in read_csv_rows(tmp_path / "grades")) == [
        "A",
        "F",
    ]
