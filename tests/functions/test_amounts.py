from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product

from pyspark.sql import functions as F

from tallyloom.functions.amounts import (
    count_or_null,
    line_value,
    ratio,
    rounded_ratio,
    share,
    total,
    total_or_zero,
)
from tests.support.spark import values


def pairs(spark, *rows):
    decimal_rows = [
        [None if value is None else Decimal(value) for value in row] for row in rows
    ]
    return spark.createDataFrame(decimal_rows, "a decimal(18,6), b decimal(18,6)")


def test_totals_ignore_nulls_and_differ_only_on_empty_input(spark):
    df = pairs(spark, ("1.5", None), (None, None), ("-0.25", None))
    no_match = F.col("a") > 9
    totals_df = df.agg(
        total("a"),
        total("b"),
        total("a", no_match),
        total_or_zero("b"),
        total_or_zero("a", no_match),
    )
    assert values(totals_df) == [(Decimal("1.25"), None, None, 0, 0)]
    assert {data_type for _, data_type in totals_df.dtypes} == {"decimal(28,6)"}


def test_count_or_null_returns_null_when_no_rows_match(spark):
    assert values(
        spark.range(3).agg(
            count_or_null(F.col("id") > 0), count_or_null(F.col("id") > 5)
        )
    ) == [(2, None)]


def test_line_value_rounds_half_away_from_zero_without_overflow(spark):
    max_amount = "999999999999.999999"
    df = pairs(
        spark,
        ("2.5", "0.402"),
        ("-2.5", "0.402"),
        ("1", None),
        (max_amount, max_amount),
    )
    expected = [
        Decimal("1.01"),
        Decimal("-1.01"),
        None,
        Decimal("999999999999999998000000.00"),
    ]
    assert values(df.select(line_value("a", "b"))) == expected


def test_ratios_are_null_when_undefined(spark):
    df = pairs(spark, ("1", "0"), (None, "2"), ("1", None))
    assert (
        values(df.select(ratio("a", "b"), rounded_ratio("a", "b"), share("a", "b")))
        == [(None, None, None)] * 3
    )


def test_rounded_ratio_matches_exact_decimal_arithmetic(spark):
    numbers = [
        "1",
        "-1",
        "3",
        "20",
        "0.000001",
        "0.15",
        "499999999.999999",
        "10000000000",
        "-999999999999.999999",
    ]
    cases = list(product(numbers, repeat=2))
    with localcontext(prec=60):
        expected = [
            (Decimal(a) / Decimal(b)).quantize(Decimal("0.1"), ROUND_HALF_UP)
            for a, b in cases
        ]
    assert values(pairs(spark, *cases).select(rounded_ratio("a", "b"))) == expected


def test_share_is_a_percentage(spark):
    df = pairs(spark, ("2", "3"), ("1", "16"), ("7", "7"))
    assert values(df.select(share("a", "b"))) == [Decimal("66.7"), Decimal("6.3"), 100]
