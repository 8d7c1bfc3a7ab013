"""Gap filling for monthly time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MONTH_COL = "month_start"


def monthly_window(*group_cols: str) -> WindowSpec:
    """Return a window over monthly totals. Partitions have one row per month, regardless of data volume."""
    return Window.partitionBy(*group_cols).orderBy(MONTH_COL)


def fill_missing_months(
    monthly_df: DataFrame, group_cols: Sequence[str] = (), through: date | None = None
) -> DataFrame:
    """Add a zero-filled row for each missing month after a group's first month.

    ``monthly_df`` has one row per group and ``MONTH_COL``; its other columns are numeric, and their nulls
    are replaced with 0. Each series ends at its last month, or at the month of ``through`` if given.
    """
    value_cols = [
        name for name in monthly_df.columns if name not in (*group_cols, MONTH_COL)
    ]
    gap_end = F.add_months(F.lead(MONTH_COL).over(monthly_window(*group_cols)), -1)
    month_ranges = monthly_df.withColumn(
        "_until", F.coalesce(gap_end, F.lit(through), MONTH_COL)
    )
    exploded = month_ranges.selectExpr(
        "*", f"explode(sequence({MONTH_COL}, _until, INTERVAL 1 MONTH)) AS _month"
    )
    zero_fill_exprs = [
        f"coalesce(if(_month = {MONTH_COL}, {name}, NULL), 0) AS {name}"
        for name in value_cols
    ]
    return exploded.selectExpr(*group_cols, f"_month AS {MONTH_COL}", *zero_fill_exprs)
