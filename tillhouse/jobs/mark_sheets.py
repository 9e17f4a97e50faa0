"""Total and grade mark sheets using user-defined Python functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import map_values_by_lookup
from tillhouse.operators.user_code import apply_to_row, apply_to_value
from tillhouse.runtime import written
from tillhouse.sources.csv_files import FREE_TEXT_CSV

# Numeric code reported for each letter grade.
GRADE_NUMBERS = {"A": 1, "B": 2, "C": 3}


def grade_sheets(
    sheets: DataFrame,
    subject_cols: Sequence[str],
    grade_fn: Callable[[float | None], str | None],
    result_fn: Callable[[dict], str | None],
    output: str,
) -> DataFrame:
    """Add totals, ``grade_fn(average)`` and ``result_fn(row)``, and export the sheets as CSV."""
    total = reduce(add, map(F.col, subject_cols))
    with_totals = sheets.withColumns(
        {"total_marks": total, "average": total / len(subject_cols)}
    )
    with_grades = with_totals.withColumns(
        {
            "grade": apply_to_value(grade_fn, "average", "string"),
            "result": apply_to_row(result_fn, with_totals.columns, "string"),
        }
    )
    with_grade_numbers = with_grades.select(
        *with_totals.columns,
        "grade",
        map_values_by_lookup("grade", GRADE_NUMBERS).alias("grade_num"),
        "result",
    )
    graded = written(with_grade_numbers, "graded-sheets")
    FREE_TEXT_CSV.write(graded, output)
    return graded
