import csv
import itertools
import operator
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse.functions import (
    arrays,
    columns,
    dates,
    json_values,
    maps,
    numbers,
    parsing,
    text,
)
from tillhouse.operators.documents import with_parsed_json


@pytest.fixture
def gives(table):
    """Return a helper that checks an expression on column ``x`` against (input, expected) pairs."""

    def assert_expression(expression, data_type, cases):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        rows = (
            table([(value,) for value, _ in cases], f"x {data_type}")
            .select(expression)
            .collect()
        )
        assert [row[0] for row in rows] == [expected for _, expected in cases]

    return assert_expression


def test_strip_removes_only_unicode_whitespace(gives):
    zero_width = chr(0x200B)
    cases = {
        f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}": "a b",
        zero_width: zero_width,
        " \t": "",
        None: None,
    }
    gives(
        text.strip("x"),
        "string",
        cases | {"é\xa0": "é", "\xa0é": "é", "à": "à", "": ""},
    )


def test_header_fields_are_normalized_to_identifiers(gives):
    cases = {
        " Order  Id ": "order_id",
        "Ship-To": "ship_to",
        "Tax(PCT)": "taxpct",
        "a - b": "a___b",
    }
    gives(text.identifier("x"), "string", cases)


def test_date_and_time_parsing_is_strict(gives):
    invalid = [
        "2023-02-29",
        "2024-2-29",
        "2024-02-29\n",
        " 2024-02-29",
        "0000-01-01",
        "2024",
        None,
    ]
    gives(
        parsing.parse_date("x"),
        "string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )
    invalid = [
        "2024-01-01 24:00",
        "2024-01-01 10:60",
        "2024-01-01 10:00:00",
        "2024-01-01T10:00",
    ]
    valid = {"2024-03-10 02:30": datetime(2024, 3, 10, 2, 30)}
    gives(parsing.parse_time("x", "minute"), "string", valid | dict.fromkeys(invalid))


def test_csv_lines_round_trip(gives):
    records = [
        list(fields)
        for fields in itertools.product(["", "a", ",", '"', ' "b", '], repeat=3)
    ]

    class Echo:
        write = staticmethod(str)

    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        writer = csv.writer(Echo, quoting=quoting, lineterminator="")
        gives(
            parsing.split_csv("x"),
            "string",
            [(writer.writerow(fields), fields) for fields in records],
        )


def test_split_csv_returns_null_for_malformed_quotes_and_handles_long_lines(gives):
    cases = dict.fromkeys(['"open', '"a"b', 'a"b', '"a" ,b', '"""'])
    cases['"' + 'x""' * 50_000 + '"' + ",y" * 50_000] = ['x"' * 50_000, *"y" * 50_000]
    gives(parsing.split_csv("x"), "string", cases)


def test_timestamps_in_dst_gap_are_not_shifted(gives):
    gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 120)
    gives(
        dates.format_iso_utc("x"),
        "timestamp_ntz",
        {gap_timestamp: "2024-03-10T02:30:00.000120+00:00"},
    )
    gives(
        dates.format_display_timestamp("x"),
        "timestamp_ntz",
        {gap_timestamp: "10/03/2024 02:30"},
    )
    hours = dates.whole_hours_between(
        "x", dates.timestamp_ntz_literal(datetime(2024, 3, 10, 4))
    )
    gives(hours, "timestamp_ntz", {gap_timestamp: 1, datetime(2024, 3, 10, 5, 59): -1})


def test_dates_and_times_are_built_only_from_valid_parts(gives):
    parts = [F.col("x")[index] for index in range(3)]
    invalid = [
        [2023, 2, 29],
        [0, 1, 1],
        [10_000, 1, 1],
        [2024, 13, 1],
        [2024, 2**40, 1],
        [2024, None, 1],
    ]
    date_cases = [
        ([2024, 2, 29], date(2024, 2, 29)),
        ([1, 1, 1], date(1, 1, 1)),
        *((ymd, None) for ymd in invalid),
    ]
    gives(dates.date_from_parts(*parts), "array<bigint>", date_cases)
    time_cases = [
        ([2, 3, 4], "02:03:04"),
        ([24, 0, 0], None),
        ([0, 60, 0], None),
        ([0, 0, 60], None),
        ([-1, 0, 0], None),
    ]
    gives(dates.time_from_parts(*parts), "array<bigint>", time_cases)
    gives(
        dates.combine_date_time("x", F.lit("02:30:00")),
        "date",
        {date(2024, 3, 10): datetime(2024, 3, 10, 2, 30), None: None},
    )


def test_format_timestamp_supports_custom_patterns(gives):
    cases = {datetime(987, 3, 10, 2, 30, 5): "day 10.03.0987T02h30'05 dd", None: None}
    gives(
        dates.format_timestamp("x", "day dd.MM.yyyyTHHhmm''ss 'dd'"),
        "timestamp_ntz",
        cases,
    )
    gives(
        dates.format_timestamp("x", "yyMMdd HH"),
        "date",
        {date(2024, 1, 2): "240102 00"},
    )


@pytest.mark.parametrize("divisor", [12, -5])
def test_floor_division_matches_python(gives, divisor):
    values = [*range(-13, 14), -(2**31), 2**31 - 1]
    gives(
        numbers.floor_divide("x", divisor),
        "int",
        {value: value // divisor for value in values},
    )
    gives(
        numbers.floor_mod("x", divisor),
        "int",
        {value: value % divisor for value in values},
    )


def test_rates_and_percentages_round_half_to_even(gives):
    cases = {"0.25": "0.22", "0.15": "0.14", "-0.25": "-0.22"}
    decimal_cases = {
        Decimal(amount): Decimal(expected) for amount, expected in cases.items()
    }
    gives(numbers.apply_rate("x", Decimal("0.9")), numbers.MONEY_TYPE, decimal_cases)
    gives(numbers.percentage("x", F.lit(8), 0), "bigint", {1: 12, 3: 38})
    gives(numbers.percentage("x", F.lit(0), 0), "bigint", {0: 0})


def test_lookup_returns_null_for_unmapped_values(gives):
    gives(
        columns.map_values_by_lookup("x", {"A": 1, "B": 2}),
        "string",
        {"A": 1, "a": None, None: None},
    )


def test_array_remove_first_and_reshape(gives):
    cases = [([2, 1, 3, 1], [2, 3, 1]), ([1], []), ([2], [2]), ([], []), (None, None)]
    gives(arrays.remove_first("x", F.lit(1)), "array<int>", cases)
    cases = [
        ([1, 2, 3, 4], [[1, 2], [3, 4]]),
        ([1, 2, 3], None),
        ([], None),
        (None, None),
    ]
    gives(arrays.reshape("x", 2), "array<int>", cases)


def test_array_arithmetic(gives):
    cases = [([1.0, None], [2.0, None]), ([1.0], None), (None, None)]
    gives(arrays.elementwise("x", arrays.ones(2), operator.add), "array<double>", cases)
    gives(arrays.zeros(F.col("x"), 3), "int", {2: [[0.0] * 3] * 2, 0: []})


@pytest.mark.parametrize(
    "bounds", [(1, None), (0, -1), (-2, 9), (-9, 2), (3, 1), (7, None)]
)
def test_slice_columns_matches_python_slicing(gives, bounds):
    cases = [(items, items[slice(*bounds)]) for items in ([], [1], [1, 2, 3, 4])]
    gives(arrays.slice_columns("x", *bounds), "array<int>", [*cases, (None, None)])


def test_map_put_entry_and_put_if_absent(gives):
    value, data_type = F.lit(1), "map<string,int>"
    gives(
        maps.put_entry("x", "k", value),
        data_type,
        [({"k": 9}, {"k": 1}), ({}, {"k": 1})],
    )
    gives(
        maps.put_if_absent("x", "k", value),
        data_type,
        [({"k": 9}, {"k": 9}), ({}, {"k": 1})],
    )


def test_json_parsing_accepts_only_a_single_object(table):
    # The malformed JSON strings are synthetic test data.
    payloads = [
        ' {"a": 1}\n',
        '{"a": 0, "a": 1}',
        '{"a": 1} x',
        '{"a": 1},',
        '{"a": 1},2]',
        "[1]",
        "",
        None,
    ]
    parsed_df = with_parsed_json(
        table([(body,) for body in payloads], "body string"), "body"
    )
    values = [
        row[0]
        for row in parsed_df.select(json_values.integer_at("document", "$.a")).collect()
    ]
    assert values == [1, 1, None, None, None, None, None, None]
    assert (
        parsed_df.sparkSession.conf.get("spark.sql.variant.allowDuplicateKeys")
        == "false"
    )


def test_json_integers_must_be_integral_and_fit_in_bigint(gives):
    cases = {
        "7": 7,
        '"-7"': -7,
        "7.0": 7,
        "2e10": 2 * 10**10,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_cases = dict.fromkeys(
        ["7.5", "1e-9", str(2**63), "true", '" 7"', '"SEVEN"', "[7]", "null"]
    )
    gives(
        json_values.integer_at(F.parse_json("x"), "$"), "string", cases | invalid_cases
    )


def test_scientific_notation_is_accepted_only_for_json_numbers(gives):
    document = F.parse_json("x")
    string_cases = dict.fromkeys(['"1E2"', '"1e2"', '" 2E1 "', '"1.5E2"'])
    for extract_number in (json_values.integer_at, json_values.decimal_at):
        gives(
            extract_number(document, "$"),
            "string",
            {"1E2": 100, "1.5E7": 15_000_000, '"100"': 100} | string_cases,
        )


def test_extract_text_returns_null_for_objects_and_arrays(gives):
    cases = {
        '{"k": 1}': None,
        "[1]": None,
        '"{k}"': "{k}",
        '"[1]"': "[1]",
        "5": "5",
        '""': "",
    }
    gives(json_values.extract_text(F.parse_json("x"), "$"), "string", cases)


def test_to_scalar_map_keeps_only_strings_integers_and_booleans(table):
    body = '{"s": "1.5", "i": -3, "big": 12345678901234567890123, "b": true, "f": 1.0, "n": null, "l": []}'
    parsed_df = with_parsed_json(table([(body,)], "body string"), "body")
    (entries,) = parsed_df.select(json_values.to_scalar_map("document")).first()
    assert entries == {
        "s": "1.5",
        "i": "-3",
        "big": "12345678901234567890123",
        "b": "true",
    }
