"""Exact monetary arithmetic and other numeric expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,2)"


def line_amount(
    quantity: ColumnOrName = "quantity", price: ColumnOrName = "price"
) -> Column:
    """Multiply quantity by unit price, exact to the cent. Returns null if either is null."""
    return (as_column(quantity) * as_column(price)).cast(MONEY_TYPE)


def money_sum(amount: ColumnOrName) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round a decimal amount to two places using half-even rounding."""
    return F.bround(amount, 2).cast(MONEY_TYPE)


def apply_rate(amount: ColumnOrName, rate: Decimal) -> Column:
    """Multiply an amount by a rate, such as a tax rate, and round half-even to the cent."""
    return round_to_cents(as_column(amount) * F.lit(rate))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles without rounding. Returns null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def unrounded_mean(value: ColumnOrName) -> Column:
    """Compute the mean as sum / count, since Spark's ``avg`` adds only four digits of scale to a decimal."""
    return safe_divide(F.sum(value), F.count(value))


def floor_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Spark's ``div`` truncates toward zero."""
    multiple = as_column(dividend).cast("bigint") - floor_mod(dividend, divisor)
    return F.call_function("div", multiple, F.lit(divisor))


def floor_mod(dividend: ColumnOrName, divisor: int) -> Column:
    """Return the remainder of :func:`floor_divide`, which has the same sign as the divisor."""
    return (as_column(dividend) % divisor + divisor) % divisor


def is_number(value: ColumnOrName) -> Column:
    """Return true if a floating-point value is neither null nor NaN."""
    return as_column(value).isNotNull() & ~F.isnan(value)


def percentage(part: ColumnOrName, total: ColumnOrName, scale: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half-even, or 0 if ``total`` is zero or null."""
    unrounded = F.try_divide(as_column(part).cast("decimal(19,0)") * 100, total)
    return F.bround(F.coalesce(unrounded, F.lit(0)), scale)
