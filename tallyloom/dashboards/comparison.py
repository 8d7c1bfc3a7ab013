"""Period-over-period comparison of measures for dashboard KPI cards."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.dashboards.slicing import Selection, slice_measures
from tallyloom.functions.amounts import change_pct
from tallyloom.functions.columns import alias_columns, quoted
from tallyloom.functions.dates import Period
from tallyloom.operators.joins import union_all
from tallyloom.warehouse.mart import Mart


def compare_periods(
    mart: Mart,
    measures: Sequence[str],
    group_by: Sequence[str],
    selection: Selection,
    prior_period: Period,
) -> DataFrame:
    """Return one row per group and measure, with ``value`` for the selection and ``prior_value`` for ``prior_period``."""
    current_df, prior_df = (
        slice_measures(mart, measures, group_by, sel)
        for sel in (selection, replace(selection, period=prior_period))
    )
    group_keys = [quoted(name) for name in current_df.columns[: len(group_by)]]
    unpivoted_df = union_all(
        df.unpivot(group_keys, list(measures), "measure", value_col)
        for value_col, df in (("value", current_df), ("prior_value", prior_df))
    )
    value = F.max("value").cast("double")
    prior_value = F.max("prior_value").cast("double")
    aggregates = alias_columns(
        value=value, prior_value=prior_value, change_pct=change_pct(value, prior_value)
    )
    return unpivoted_df.groupBy(*group_keys, "measure").agg(*aggregates)
