"""Data quality rule types. Each rule defines its own failure condition and null handling."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, quoted
from tillhouse.functions.numbers import is_number
from tillhouse.functions.parsing import parse_date
from tillhouse.functions.text import is_blank
from tillhouse.operators.cleaning import missing_flags
from tillhouse.operators.joins import key_counts, with_match_flag

WHOLE_TABLE = "*"


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for a rule on a single ``column`` or on the whole table."""

    name: ClassVar[str]
    column: str

    @property
    @abstractmethod
    def problem(self) -> str:
        """The failure message, phrased to follow a row count such as "12 rows ..."."""


class ValueRule(Rule):
    """A rule that can report its invalid values."""

    @abstractmethod
    def offenders(self, df: DataFrame) -> DataFrame:
        """Return each distinct invalid value as a ``bad_value`` string with its ``row_count``."""

    def _counted(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.column).agg(F.count("*").alias("row_count"))

    def _as_text(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.select(
            F.col(self.column).cast("string").alias("bad_value"), "row_count"
        )


class RowRule(ValueRule):
    """A rule evaluated independently for each row. All row rules on a table share one scan."""

    @abstractmethod
    def is_broken(self, df: DataFrame) -> Column:
        """Return a non-null boolean column that is true for the failing rows of ``df``."""

    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column that marks the rows that violate the rule."""
        return df.withColumn(flag_column, self.is_broken(df))

    def offenders(self, df: DataFrame) -> DataFrame:
        return self._as_text(self._counted(df.where(self.is_broken(df))))

    def _holds_text(self, df: DataFrame) -> bool:
        return dict(df.dtypes)[self.column] == "string"


class NotNull(RowRule):
    """Checks that values are not null, NaN or blank strings."""

    name = "not_null"
    problem = "are null or blank"

    def is_broken(self, df: DataFrame) -> Column:
        return (
            is_blank(self.column)
            if self._holds_text(df)
            else missing_flags(df, [self.column])[0]
        )


@dataclass(frozen=True)
class InRange(RowRule):
    """Checks that values are numeric and within the optional, inclusive bounds."""

    name = "range"
    low: float | None = None
    high: float | None = None

    @property
    def problem(self) -> str:
        low, high = ("" if bound is None else bound for bound in (self.low, self.high))
        return f"are not a number in {low}..{high}"

    def is_broken(self, df: DataFrame) -> Column:
        number = F.col(self.column).try_cast("double")
        violations = [~is_number(number)]
        if self.low is not None:
            violations.append(number < self.low)
        if self.high is not None:
            violations.append(number > self.high)
        return any_of(violations)


@dataclass(frozen=True)
class HasFormat(RowRule):
    """Checks that values match a regex anchored at the start. Nulls and blank strings are skipped.

    Character classes such as ``\\w`` are Unicode-aware. End the pattern with ``\\z`` for a full match.
    """

    name = "format"
    problem = "are malformed"
    pattern: str

    def is_broken(self, df: DataFrame) -> Column:
        text = F.col(self.column).cast("string")
        return ~is_blank(text) & ~text.rlike(rf"(?U)\A(?:{self.pattern})")


@dataclass(frozen=True)
class OneOf(RowRule):
    """Checks that values exactly match one of the allowed values. Nulls fail."""

    name = "values"
    problem = "hold no allowed value"
    allowed: Sequence[Any]

    def is_broken(self, df: DataFrame) -> Column:
        return F.isnull(self.column) | ~F.col(self.column).isin(*self.allowed)


@dataclass(frozen=True)
class NotInFuture(RowRule):
    """Checks that dates are not after ``today``. Nulls and unparseable strings are skipped."""

    name = "no_future"
    today: date

    @property
    def problem(self) -> str:
        return f"lie after {self.today}"

    def is_broken(self, df: DataFrame) -> Column:
        date_col = (
            parse_date(self.column)
            if self._holds_text(df)
            else F.col(self.column).cast("date")
        )
        return F.coalesce(date_col > self.today, F.lit(False))


class Unique(ValueRule):
    """Checks that values are unique, treating nulls as equal. A duplicate pair counts as two failures."""

    name = "unique"
    problem = "share their value with another row"

    def offenders(self, df: DataFrame) -> DataFrame:
        return self._as_text(self._counted(df).where("row_count > 1"))


@dataclass(frozen=True)
class NoDuplicateRows(ValueRule):
    """Checks for exact duplicate rows. Every occurrence counts as a failure."""

    name = "no_duplicate_rows"
    problem = "have an identical twin"
    column: str = field(default=WHOLE_TABLE, init=False)

    def offenders(self, df: DataFrame) -> DataFrame:
        columns = [quoted(name) for name in df.columns]
        duplicates_df = (
            df.groupBy(*columns).agg(F.count("*").alias("_rows")).where("_rows > 1")
        )
        return duplicates_df.select(
            F.to_json(F.struct(*columns)).alias("bad_value"),
            F.col("_rows").alias("row_count"),
        )


@dataclass(frozen=True)
class ForeignKey(ValueRule):
    """Checks that values exist in ``parent``. Nulls fail, and ``parent_column`` defaults to ``column``."""

    name = "fk"
    problem = "have no parent row"
    parent: DataFrame
    parent_column: str | None = None

    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column that marks the rows that violate the rule."""
        return with_match_flag(df, self._keys(), self.column, flag_column).withColumn(
            flag_column, ~F.col(flag_column)
        )

    def offenders(self, df: DataFrame) -> DataFrame:
        orphans_df = self.key_counts(df).where("is_orphan")
        return self._as_text(orphans_df.withColumnRenamed("lefts", "row_count"))

    @property
    def parent_key(self) -> str:
        """The name of the referenced column in the parent table."""
        return self.parent_column or self.column

    def key_counts(self, df: DataFrame) -> DataFrame:
        """Count rows per key in ``df`` (``lefts``) and the parent (``rights``), and add ``is_orphan``."""
        is_orphan = (F.col("lefts") > 0) & (
            F.isnull(self.column) | (F.col("rights") == 0)
        )
        return key_counts(df, self._keys(), self.column).withColumn(
            "is_orphan", is_orphan
        )

    def _keys(self) -> DataFrame:
        return self.parent.select(F.col(self.parent_key).alias(self.column))


@dataclass(frozen=True)
class RowCount(Rule):
    """Checks that the row count is within the inclusive bounds. A violation counts as one failure."""

    name = "row_count"
    column: str = field(default=WHOLE_TABLE, init=False)
    minimum: int = 1
    maximum: int | None = None

    @property
    def problem(self) -> str:
        return f"where {self.minimum}..{'' if self.maximum is None else self.maximum} were expected"

    def is_broken_by(self, row_count: Column) -> Column:
        """Return a boolean column that is true when ``row_count`` is out of bounds."""
        below_minimum = row_count < self.minimum
        return (
            below_minimum
            if self.maximum is None
            else below_minimum | (row_count > self.maximum)
        )
