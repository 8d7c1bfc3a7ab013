"""Approximate distinct buyer counts for any period, from monthly HyperLogLog sketches.

Distinct counts are not additive across months, but sketches can be merged. The monthly sketches are
stored once and rolled up into longer periods without rescanning the invoice lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import alias_columns
from tallyloom.functions.dates import month_start

BUYER_SKETCHES = "agg_buyer_sketches"

# 2**14 registers give a standard error of about 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14
_MERGE_GROUPS = 256


def build_monthly_buyer_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and an HLL sketch of customers per ``item_group`` and month of ``invoice_date``."""
    # Hash the customer because sketches ignore empty strings, which are valid customer values.
    customer_hash = F.when(F.isnotnull("customer"), F.xxhash64("customer"))
    group_keys = "item_group", month_start("invoice_date").alias("month_start")
    # Aggregate in two stages so that no single task receives a group's sketch from every upstream task.
    partial_sketches = lines.groupBy(
        *group_keys, F.spark_partition_id() % _MERGE_GROUPS
    ).agg(
        *alias_columns(
            line_count=F.count("*"),
            buyers=F.hll_sketch_agg(customer_hash, _HLL_LG_CONFIG_K),
        )
    )
    agg_exprs = alias_columns(
        line_count=F.sum("line_count"), buyers=F.hll_union_agg("buyers")
    )
    return partial_sketches.groupBy("item_group", "month_start").agg(*agg_exprs)


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Return line counts and estimated distinct buyers per item group for each month, each year and ``all``."""
    period_expr = "explode(array(date_format(month_start, 'yyyy-MM'), date_format(month_start, 'yyyy'), 'all')) AS period"
    agg_exprs = alias_columns(
        line_count=F.sum("line_count"),
        approx_customers=F.hll_sketch_estimate(F.hll_union_agg("buyers")),
    )
    return (
        sketches.selectExpr("*", period_expr)
        .groupBy("item_group", "period")
        .agg(*agg_exprs)
    )
