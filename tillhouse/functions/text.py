"""String trimming, matching and search functions. Positions and lengths are measured in code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return F.coalesce(strip(text) == "", F.lit(True))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return true if the entire string matches. Unlike ``$``, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def index_of(text: ColumnOrName, substring: str) -> Column:
    """Return the zero-based index of the first occurrence of ``substring``, or -1 if not found."""
    return F.instr(text, substring) - 1


def occurrences(text: ColumnOrName, substring: str) -> Column:
    """Count the non-overlapping occurrences of ``substring``."""
    removed_length = F.length(text) - F.length(F.replace(text, F.lit(substring)))
    return (removed_length / len(substring)).cast("int")


def substring_after_last(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the last separator, or null if the separator is not found."""
    return F.when(
        as_column(text).contains(separator), F.substring_index(text, separator, -1)
    )


def strip_suffix_or_null(text: ColumnOrName, suffix: str) -> Column:
    """Remove ``suffix``, or return null if the string does not end with it."""
    stem = F.left(text, F.length(text) - len(suffix))
    return F.when(as_column(text).endswith(suffix), stem)


def snake_case(name: ColumnOrName) -> Column:
    """Trim and lowercase a header name, replacing each run of whitespace with an underscore."""
    return F.regexp_replace(F.lower(strip(name)), f"[{WHITE_SPACE}]+", "_")


def identifier(name: ColumnOrName) -> Column:
    """Apply :func:`snake_case`, then replace hyphens with underscores and remove parentheses."""
    return F.translate(snake_case(name), "-()", "_")
