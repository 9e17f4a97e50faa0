"""Application logs with entries such as ``2025-12-01 03:15:05,638 - INFO - message``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_time
from tillhouse.functions.text import WHITE_SPACE, strip
from tillhouse.operators.cleaning import compute_once

# Valid log levels, in order of increasing severity.
LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")

_TIME = rf"\d{{4}}-\d\d-\d\d[{WHITE_SPACE}]\d\d:\d\d:\d\d,\d{{3}}"
_SEPARATOR = " - "
_LEVEL_START = len("yyyy-MM-dd HH:mm:ss,SSS" + _SEPARATOR) + 1
_ENTRY_PATTERN = rf"\A{_TIME}{_SEPARATOR}({'|'.join(LEVELS)}){_SEPARATOR}"
# The lookbehind anchors matches to the start of a name, keeping the search linear on long runs of letters.
_KEY_VALUE_PATTERN = r"(?<![a-z_])[a-z_]++=[0-9]+"


def parse_log_entries(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``log_time``, ``log_level`` and ``message``, dropping non-matching lines.

    Entries with an invalid timestamp are kept with a null ``log_time``.
    """
    stripped = compute_once(lines, "_text", strip("line"))
    with_level = compute_once(
        stripped, "log_level", F.regexp_extract("_text", _ENTRY_PATTERN, 1)
    )
    text = F.col("_text")
    timestamp = F.concat(
        text.substr(1, 10),
        F.lit(" "),
        text.substr(12, 8),
        F.lit("."),
        text.substr(21, 3),
    )
    return with_level.where(F.col("log_level") != "").select(
        *(name for name in lines.columns if name != "line"),
        parse_time(timestamp, "millisecond").alias("log_time"),
        "log_level",
        F.substr(text, F.length("log_level") + (_LEVEL_START + len(_SEPARATOR))).alias(
            "message"
        ),
    )


def count_entries_by_level(lines: DataFrame) -> DataFrame:
    """Count the ``entries`` for each of the five log levels, including zero counts."""
    counts = (F.count_if(F.col("log_level") == level).alias(level) for level in LEVELS)
    return (
        parse_log_entries(lines).agg(*counts).unpivot([], None, "log_level", "entries")
    )


def extract_numeric_fields(lines: DataFrame) -> DataFrame:
    """Return one row per ``name=number`` pair in any line, with the first timestamp in that line."""
    other_columns = [name for name in lines.columns if name != "line"]
    candidates = lines.where(F.col("line").contains("="))
    pairs = candidates.withColumn(
        "first_time", F.regexp_substr("line", F.lit(_TIME))
    ).select(
        *other_columns,
        "first_time",
        F.posexplode(F.regexp_extract_all("line", F.lit(_KEY_VALUE_PATTERN), 0)).alias(
            "index", "pair"
        ),
    )
    return pairs.select(
        *other_columns,
        (F.col("index") + 1).alias("match_no"),
        F.substring_index("pair", "=", 1).alias("field_name"),
        F.substring_index("pair", "=", -1).alias("field_value"),
        "first_time",
    )
