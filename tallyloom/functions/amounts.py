"""Exact decimal arithmetic for monetary amounts and quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column

AMOUNT = "decimal(18,6)"
TOTAL = "decimal(28,6)"
MONEY = "decimal(28,2)"
PERCENTAGE = "decimal(4,1)"


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally filtered by ``where``. Return null if there are no values to sum."""
    return F.sum(amount if where is None else F.when(where, as_column(amount))).cast(
        TOTAL
    )


def total_or_zero(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Like ``total``, but return 0 instead of null."""
    return F.zeroifnull(total(amount, where))


def count_or_null(condition: Column) -> Column:
    """Count the rows matching ``condition``, returning null if there are none."""
    return F.nullifzero(F.count_if(condition))


def line_value(qty: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply quantity by rate and round half-up to 2 decimal places."""
    return F.round(as_column(qty) * as_column(rate), 2).cast(MONEY)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles. Return null if either operand is null or the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide exactly and round half-up to 1 decimal place. Null if either operand is null or the denominator is 0.

    Spark's decimal division would round 0.0499999 to 0.05, which would then round up to 0.1. Subtracting
    the remainder first truncates the quotient to whole hundredths and avoids this double rounding.
    """
    scaled_numerator = as_column(numerator).cast("decimal(32,6)") * 100
    divisor = as_column(denominator).cast(TOTAL)
    hundredths = F.try_divide(
        scaled_numerator - F.try_mod(scaled_numerator, divisor), divisor
    )
    return F.round(hundredths / 100, 1).cast("decimal(28,1)")


def share(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded half-up to 1 decimal place."""
    return rounded_ratio(as_column(part) * 100, whole).cast(PERCENTAGE)


def change_pct(value: Column, prior: Column) -> Column:
    """Return the percentage change relative to ``abs(prior)``, so an increase from a negative value is positive."""
    return ratio((value - prior) * 100, F.abs(prior))
