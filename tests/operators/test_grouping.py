from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.ranking import first_per_key, last_per_key, top
from tallyloom.operators.series import fill_missing_months
from tallyloom.operators.subtotals import rollup_subtotals
from tests.support.spark import collect_by_key, values


@pytest.fixture
def readings(spark):
    rows = [
        ("a", 2, None),
        ("a", 1, "x"),
        ("a", None, "y"),
        (None, 5, "z"),
        (None, 4, "w"),
    ]
    return spark.createDataFrame(rows, "owner string, time int, value string")


def test_first_and_last_per_key_preserve_null_values_and_keys(readings):
    assert collect_by_key(
        last_per_key(readings, ["owner"], ["time"]), "owner", "value"
    ) == {"a": None, None: "z"}
    assert collect_by_key(
        first_per_key(readings, ["owner"], ["time"]), "owner", "value"
    ) == {"a": "y", None: "w"}


def test_top_breaks_ties_by_label_with_nulls_last(spark):
    df = spark.createDataFrame(
        [("b", 5), (None, 5), ("a", 5), ("c", None), ("d", 9)],
        "label string, score int",
    )
    assert values(top(df, 4, "score", ["label"]), "place", "label") == [
        (1, "d"),
        (2, "a"),
        (3, "b"),
        (4, None),
    ]


def test_rollup_depth_distinguishes_subtotal_from_null_key(readings):
    rollup_df = rollup_subtotals(readings, ["owner"], [F.sum("time").alias("time")])
    assert set(values(rollup_df)) == {(0, None, 12), (1, "a", 3), (1, None, 9)}


def test_rollup_returns_grand_total_for_empty_input(readings):
    rollup_df = rollup_subtotals(
        readings.limit(0), ["owner", "value"], [F.sum("time"), F.count("time")]
    )
    assert values(rollup_df) == [(0, None, None, None, 0)]


def test_missing_months_are_filled_with_zeros(spark):
    rows = [
        ("a", date(2025, 11, 1), 1),
        ("a", date(2026, 1, 1), None),
        ("b", date(2026, 2, 1), 3),
    ]
    monthly_df = spark.createDataFrame(
        rows, "owner string, month_start date, amount int"
    )
    filled_df = fill_missing_months(
        monthly_df, ["owner"], through=date(2026, 2, 28)
    ).withColumn("month", F.month("month_start"))
    expected = [("a", 1, 0), ("a", 2, 0), ("a", 11, 1), ("a", 12, 0), ("b", 2, 3)]
    assert sorted(values(filled_df, "owner", "month", "amount")) == expected
