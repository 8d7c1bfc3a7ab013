from datetime import date

import pytest

from tallyloom.functions.dates import DEFAULT_CALENDAR, Period, date_id
from tests.support.spark import values


def test_calendar_date_id_is_null_outside_calendar_range(spark):
    days = [
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2030, 12, 31),
        date(2031, 1, 1),
        None,
    ]
    df = spark.createDataFrame([(day,) for day in days], "day date")
    assert values(df.select(DEFAULT_CALENDAR.date_id("day"))) == [
        None,
        20200101,
        20301231,
        None,
        None,
    ]
    assert values(df.select(date_id("day"))) == [
        20191231,
        20200101,
        20301231,
        20310101,
        None,
    ]


@pytest.mark.parametrize(
    ("day", "years", "first"),
    [
        (date(2026, 3, 31), 1, date(2025, 4, 1)),
        (date(2026, 4, 1), 1, date(2026, 4, 1)),
        (date(2026, 3, 14), 2, date(2024, 4, 1)),
    ],
)
def test_fiscal_years_start_in_april(day, years, first):
    assert Period.fiscal_years_to(day, years) == Period(first, day)


def test_period_round_trips_through_string():
    assert Period.parse(str(Period.year(2025))) == Period(
        date(2025, 1, 1), date(2025, 12, 31)
    )


def test_prior_year_period_clamps_leap_day_to_february_28():
    assert (
        str(Period.parse("2023-04-01..2024-02-29").a_year_earlier())
        == "2022-04-01..2023-02-28"
    )


def test_contains_uses_inclusive_bounds():
    assert DEFAULT_CALENDAR.contains(Period.year(2030))
    assert not DEFAULT_CALENDAR.contains(Period(date(2019, 12, 31), date(2020, 6, 1)))
