"""Date and timestamp functions that are independent of the session time zone."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600

_EPOCH = datetime(1970, 1, 1)

# One-based start position of each format token in a yyyy-MM-dd HH:mm:ss string.
_FIELD_POSITIONS = {"yyyy": 1, "yy": 3, "MM": 6, "dd": 9, "HH": 12, "mm": 15, "ss": 18}
_FORMAT_TOKEN_PATTERN = re.compile(
    rf"{'|'.join(_FIELD_POSITIONS)}|'[^']*'|.", re.DOTALL
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal that is independent of the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def date_id(date: ColumnOrName) -> Column:
    """Return the date dimension key as a ``yyyyMMdd`` integer."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def month_name(date: ColumnOrName) -> Column:
    """Return the full English month name."""
    return F.date_format(date, "MMMM")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` values."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def whole_hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of hours between two ``timestamp_ntz`` values, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("interval hour").cast("bigint")


def ntz_to_timestamp(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp`` type required for watermarks."""
    return F.timestamp_seconds(
        seconds_between(timestamp_ntz_literal(_EPOCH), timestamp)
    )


def timestamp_to_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``. Inverse of :func:`ntz_to_timestamp`."""
    return F.timestamp_add(
        "microsecond", F.unix_micros(timestamp), timestamp_ntz_literal(_EPOCH)
    )


def date_from_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName
) -> Column:
    """Build a date from integer columns. Returns null if it is invalid or outside years 1 to 9999."""
    parts = [as_column(part).try_cast("int") for part in (year, month, day)]
    return F.when(
        parts[0].between(1, 9999),
        F.try_make_timestamp_ntz(*parts, *[F.lit(0)] * 3).cast("date"),
    )


def time_from_parts(
    hour: ColumnOrName, minute: ColumnOrName, second: ColumnOrName
) -> Column:
    """Build an ``HH:mm:ss`` string from integer columns. Out-of-range values return null instead of rolling over."""
    hour, minute, second = map(as_column, (hour, minute, second))
    is_valid = hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    return F.when(
        is_valid,
        F.concat_ws(
            ":",
            *(F.lpad(part.cast("string"), 2, "0") for part in (hour, minute, second)),
        ),
    )


def combine_date_time(date: ColumnOrName, time_of_day: ColumnOrName) -> Column:
    """Combine a date and a :func:`time_from_parts` string into a ``timestamp_ntz``, or null if either is null."""
    return F.concat(as_column(date).cast("string"), F.lit(" "), time_of_day).cast(
        "timestamp_ntz"
    )


def format_timestamp(timestamp: ColumnOrName, pattern: str) -> Column:
    """Format a date or ``timestamp_ntz`` using ``pattern``. Supports years 1 to 9999.

    ``yyyy``, ``yy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss`` produce zero-padded fields. Other characters
    and single-quoted text are literals. Use two consecutive single quotes for a literal quote.
    """
    timestamp_str = _to_timestamp_string(as_column(timestamp).cast("timestamp_ntz"))

    def render_token(token: str) -> Column:
        if token in _FIELD_POSITIONS:
            return timestamp_str.substr(_FIELD_POSITIONS[token], len(token))
        return F.lit(token.strip("'") or "'")

    return F.concat(
        timestamp_str.substr(1, 0),
        *map(render_token, _FORMAT_TOKEN_PATTERN.findall(pattern)),
    )


def format_display_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a ``timestamp_ntz`` as ``dd/MM/yyyy HH:mm``."""
    return format_timestamp(timestamp, "dd/MM/yyyy HH:mm")


def format_iso_utc(timestamp: ColumnOrName) -> Column:
    """Format a UTC ``timestamp_ntz`` as ``yyyy-MM-ddTHH:mm:ss.SSSSSS+00:00``."""
    timestamp_str = _to_timestamp_string(timestamp)
    fraction = F.rpad(timestamp_str.substr(21, 6), 6, "0")
    return F.concat(
        timestamp_str.substr(1, 10),
        F.lit("T"),
        timestamp_str.substr(12, 8),
        F.lit("."),
        fraction,
        F.lit("+00:00"),
    )


def _to_timestamp_string(timestamp: ColumnOrName) -> Column:
    # Avoid date_format: it uses the session time zone, which shifts timestamps that fall in a DST gap.
    return as_column(timestamp).cast("string")
