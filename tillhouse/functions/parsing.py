"""Strict string parsers that return null unless the input exactly matches the expected format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.functions.text import full_match

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MINUTE_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}"
_TIMESTAMP_PATTERNS = {
    "minute": _MINUTE_PATTERN,
    "second": _MINUTE_PATTERN + r":[0-9]{2}",
    "millisecond": _MINUTE_PATTERN + r":[0-9]{2}\.[0-9]{3}",
}

# Matches one standard CSV field: either quoted, with embedded quotes doubled, or containing no quotes.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def parse_matching(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast a string to ``data_type`` if it fully matches ``pattern`` and the value is valid for the type."""
    return F.when(full_match(text, pattern), as_column(text).try_cast(data_type))


def parse_id(text: ColumnOrName) -> Column:
    """Parse a base-10 string as a 64-bit integer."""
    return parse_matching(text, r"[+-]?[0-9]+", "bigint")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return parse_matching(text, _DATE_PATTERN, "date")


def parse_time(text: ColumnOrName, precision: str = "second") -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp, or one with minute or millisecond ``precision``."""
    return parse_matching(text, _TIMESTAMP_PATTERNS[precision], "timestamp_ntz")


def split_commas(line: ColumnOrName) -> Column:
    """Split a line on commas, treating quotes as ordinary characters."""
    return F.split(line, ",")


def split_csv(line: ColumnOrName) -> Column:
    """Split a standard CSV line into unquoted fields. Returns null if the quoting is malformed.

    Spark's CSV reader silently repairs malformed quoting, but loaders need to detect it.
    """
    line = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    is_well_formed = full_match(
        line, f"(?>{_CSV_FIELD_PATTERN})(?:,(?>{_CSV_FIELD_PATTERN}))*+"
    )
    return F.when(~line.contains('"'), split_commas(line)).when(
        is_well_formed, F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
