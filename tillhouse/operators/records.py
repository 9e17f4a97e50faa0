"""Parsing of comma-separated lines with a fixed field order into typed records.

Input is a DataFrame with ``file_name``, ``line_no`` and ``line`` columns. Malformed lines never fail
the job: they are flagged, and the caller decides whether to reject the line or the entire file.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_match
from tillhouse.functions.parsing import parse_matching, split_commas, split_csv
from tillhouse.functions.text import null_if_empty, strip
from tillhouse.operators.cleaning import compute_once


@dataclass(frozen=True)
class Field:
    """A record field. ``parse`` returns null for invalid input; if omitted, the value stays a string."""

    name: str
    parse: Callable[[Column], Column] | None = None
    required: bool = False


@dataclass(frozen=True)
class RecordLayout:
    """A record's fields and whether they may be quoted. Empty fields are parsed as null."""

    fields: tuple[Field, ...]
    quoted: bool = False

    @property
    def names(self) -> list[str]:
        """The field names, in order."""
        return [field.name for field in self.fields]

    def requiring(self, *names: str) -> RecordLayout:
        """Return a copy of the layout with only the given fields marked as required."""
        fields = tuple(
            replace(field, required=field.name in names) for field in self.fields
        )
        return replace(self, fields=fields)


def parse_records(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add typed fields, ``is_valid`` and the first ``problem``. The raw ``line`` is null for valid rows."""
    field_errors = (
        F.concat(error, F.lit(f" in {name}"))
        for name, _, error in _field_errors(layout)
    )
    validated_df = compute_once(
        _with_parsed_values(lines, layout),
        "problem",
        F.coalesce(_line_error(layout), *field_errors),
    )
    is_valid = F.isnull("problem")
    return validated_df.withColumns(
        {"is_valid": is_valid, "line": F.when(~is_valid, F.col("line"))}
    ).drop("_fields")


def find_record_errors(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return one row per error, with its ``column_name``, ``problem`` and ``raw_value``.

    A line that cannot be split into the layout's fields produces a single error under the column ``*``.
    """

    def build_error(column: str, raw_value: Column, error: Column) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            error.alias("problem"),
            raw_value.alias("raw_value"),
        )

    line_error = _line_error(layout)
    errors = F.when(
        line_error.isNotNull(), F.array(build_error("*", F.col("line"), line_error))
    ).otherwise(F.array(*(build_error(*check) for check in _field_errors(layout))))
    errors_df = _with_parsed_values(lines, layout).select(
        "file_name", "line_no", F.inline(errors)
    )
    return errors_df.where(F.isnotnull("problem"))


def validate_records(
    lines: DataFrame, num_fields: int, position: int, name: str, minimum: int
) -> DataFrame:
    """Validate loosely formatted lines by field count and the integer at the 1-based ``position``.

    Adds ``field_count``, the parsed integer as ``name``, and a ``verdict`` of ``field_count``,
    ``not_integer``, ``below_minimum`` or ``ok``. Whitespace around the integer is ignored.
    """
    split_df = lines.withColumn("_fields", split_commas("line"))
    extracted_df = split_df.withColumns(
        {"field_count": F.size("_fields"), name: strip(F.get("_fields", position - 1))}
    )
    field_count_matches = F.col("field_count") == num_fields
    parsed_value = F.when(
        field_count_matches, parse_matching(name, r"[+-]?[0-9]{1,18}", "bigint")
    )
    failures = [
        (~field_count_matches, "field_count"),
        (F.isnull(name), "not_integer"),
        (F.col(name) < minimum, "below_minimum"),
    ]
    validated_df = extracted_df.withColumn(name, parsed_value).withColumn(
        "verdict", first_match(failures, "ok")
    )
    return validated_df.drop("_fields")


def _with_parsed_values(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    split_df = compute_once(
        lines, "_fields", (split_csv if layout.quoted else split_commas)("line")
    )
    return split_df.withColumns(
        {
            field.name: (field.parse or null_if_empty)(F.get("_fields", index))
            for index, field in enumerate(layout.fields)
        }
    )


def _line_error(layout: RecordLayout) -> Column:
    field_count_mismatch = F.size("_fields") != len(layout.fields)
    return first_match(
        [(F.isnull("_fields"), "broken_quoting"), (field_count_mismatch, "field_count")]
    )


def _field_errors(layout: RecordLayout) -> list[tuple[str, Column, Column]]:
    """Return the name, raw value and error (null if valid) of each parsed or required field."""
    checks = []
    for index, field in enumerate(layout.fields):
        if field.parse or field.required:
            raw_value = F.get("_fields", index)
            error_if_empty = "missing" if field.required else None
            error = first_match(
                [(raw_value == "", error_if_empty), (F.isnull(field.name), "bad_value")]
            )
            checks.append((field.name, raw_value, error))
    return checks
