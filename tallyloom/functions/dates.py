"""Date ranges and calendar attributes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column

FISCAL_YEAR_FIRST_MONTH = 4


def date_id(day: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def days_before(as_of: date, day: ColumnOrName) -> Column:
    """Return the number of days from ``day`` to ``as_of``, negative if ``day`` is later."""
    return F.datediff(F.lit(as_of), day)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain literal would be shifted by the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def year(cls, year: int) -> Period:
        """Return the period for a full calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def fiscal_years_to(cls, day: date, years: int = 1) -> Period:
        """Return the fiscal year-to-date period ending on ``day``, extended back to span ``years`` fiscal years."""
        fiscal_year = day.year - (day.month < FISCAL_YEAR_FIRST_MONTH)
        return cls(date(fiscal_year - years + 1, FISCAL_YEAR_FIRST_MONTH, 1), day)

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period string such as ``2025-04-01..2026-03-31``."""
        first, last = text.split("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def a_year_earlier(self) -> Period:
        """Return the same period in the prior year, mapping 29 February to 28 February."""
        bounds = (
            day.replace(day=28) if (day.month, day.day) == (2, 29) else day
            for day in (self.first, self.last)
        )
        return Period(*(day.replace(year=day.year - 1) for day in bounds))

    def contains(self, other: Period) -> bool:
        """Return whether this period fully contains ``other``."""
        return self.first <= other.first and other.last <= self.last

    def covers(self, day: ColumnOrName) -> Column:
        """Return a predicate that is true when ``day`` falls within the period."""
        return as_column(day).between(self.first, self.last)

    def date_id(self, day: ColumnOrName) -> Column:
        """Return the date key for ``day``, or null if it falls outside the period."""
        return F.when(self.covers(day), date_id(day))


DEFAULT_CALENDAR = Period(date(2020, 1, 1), date(2030, 12, 31))

# All attributes derive from the date alone, so reports compute them instead of joining the date dimension.
DATE_ATTRIBUTES: dict[str, Callable[[ColumnOrName], Column]] = {
    "date_id": date_id,
    "full_date": as_column,
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "month_name": lambda day: F.date_format(day, "MMMM"),
    "week_of_year": F.weekofyear,
    "day_of_week": lambda day: F.dayofweek(day) - 1,
    "day_name": lambda day: F.date_format(day, "EEEE"),
    "day_of_month": F.dayofmonth,
    "is_weekend": lambda day: F.weekday(day) >= 5,
    "fiscal_year": lambda day: F.year(
        F.add_months(day, 1 - FISCAL_YEAR_FIRST_MONTH)
    ).cast("string"),
}


def date_attributes(day: ColumnOrName, *names: str) -> list[Column]:
    """Return the named calendar attributes of a date. Weeks are ISO weeks and Sunday is day 0."""
    return [DATE_ATTRIBUTES[name](day).alias(name) for name in names]
