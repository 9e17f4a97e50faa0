"""Shared test helpers for comparing rows, running SQL in DuckDB and inspecting query plans."""

from __future__ import annotations

import csv
import io
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.dataset import SCHEMAS

_SQL_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def get_test_data_dir(name: str) -> str:
    """Return the path of the named dataset directory under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_files(directory: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write text files from a mapping of relative paths to lines, and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def read_csv_rows(directory: Path) -> list[dict[str, str]]:
    """Read the rows of every CSV file in a directory, in filename order."""
    parts = sorted(directory.glob("*.csv"))
    return [
        row
        for part in parts
        for row in csv.DictReader(io.StringIO(part.read_bytes().decode()))
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(target: object, method: str) -> Iterator[None]:
    """Patch a method to raise ``SimulatedCrash`` and assert that the enclosed block raises it."""
    with mock.patch.object(target, method, side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        yield


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(row[-1] for row in df.select("*", F.spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point summation error."""
    left = _sorted_rows(actual)
    right = _sorted_rows(expected)
    for got, wanted in zip(left, right):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(left) == len(
        right
    ), f"unmatched rows: {(left[len(right) :] + right[len(left) :])[:5]}"


def assert_matches_sql(
    df: DataFrame,
    sql: str,
    data_dir: str,
    excluded_columns: Iterable[str] = (),
    tables: Iterable[str] = SCHEMAS,
) -> None:
    """Assert that schema and rows match a DuckDB query; ``excluded_columns`` only need to be non-null."""
    with duckdb.connect() as conn:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        expected_schema = [
            row[:2] for row in conn.execute(f"DESCRIBE {sql}").fetchall()
        ]
        expected_rows = conn.execute(sql).fetchall()
    actual_schema = df.drop(*excluded_columns).dtypes
    assert [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in actual_schema
    ] == expected_schema
    rows = df.collect()
    assert all(row[name] is not None for row in rows for name in excluded_columns)
    column_indices = [df.columns.index(name) for name, _ in actual_schema]
    assert_rows(
        ([row[index] for index in column_indices] for row in map(tuple, rows)),
        expected_rows,
    )


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, collected), key=lambda row: [_sort_key(value) for value in row]
    )


def _sort_key(value: object) -> str:
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
