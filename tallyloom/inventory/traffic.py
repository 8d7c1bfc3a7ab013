"""Approximate movement statistics from mergeable sketches, each computed in one pass with bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyloom.functions.amounts import AMOUNT

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error of about 0.14% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 2048

# Merge sketches in two stages so that no single task has to merge all the partial sketches.
_MERGE_GROUPS = 256


def movement_quantiles(movements_df: DataFrame) -> DataFrame:
    """Estimate ``QUANTILES`` of the movement size per warehouse and direction.

    Sizes are scaled to integer millionths before sketching, so each estimate is an exact observed value.
    """
    sketch_expr = f"kll_sketch_agg_bigint(bigint(abs(actual_qty) * 1000000), {_QUANTILE_SKETCH_SIZE})"
    grouped = _group_by_with_salt(
        movements_df.filter("actual_qty != 0"), "warehouse", "movement_type"
    )
    partial_df = grouped.agg(
        F.count("*").alias("entries"), F.expr(sketch_expr).alias("sizes")
    )
    merged_df = partial_df.groupBy("warehouse", "movement_type").agg(
        F.sum("entries").alias("entry_count"),
        F.expr(f"kll_merge_agg_bigint(sizes, {_QUANTILE_SKETCH_SIZE}) AS sizes"),
    )
    quantile_exprs = (
        f"cast(kll_sketch_get_quantile_bigint(sizes, {rank}D) * 0.000001 AS {AMOUNT}) AS {name}"
        for name, rank in QUANTILES.items()
    )
    return merged_df.selectExpr(
        "warehouse", "movement_type", "entry_count", *quantile_exprs
    )


def find_frequent_items(movements_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all items with more than ``min_share`` of the entries, and none with less than half that share.

    A frequent-items sketch with m counters overestimates a count by at most 3.5/m of the entries and never
    underestimates it. The sketch is sized to keep this error under a quarter of ``min_share``, and estimates
    of at least three quarters of ``min_share`` are returned. Only sketches are shuffled, not input rows.
    """
    num_counters = math.ceil(4 * 3.5 / min_share)
    # Merging requires at least one sketch, so add a null placeholder row in case the ledger is empty.
    placeholder_df = movements_df.sparkSession.sql("SELECT string(NULL) AS item_code")
    item_codes_df = movements_df.select("item_code").dropna().union(placeholder_df)
    partial_df = _group_by_with_salt(item_codes_df).agg(
        F.count("item_code").alias("entries"),
        F.expr(f"approx_top_k_accumulate(item_code, {num_counters}) AS sketch"),
    )
    merged_df = partial_df.selectExpr(
        "sum(entries) AS total_entries",
        f"approx_top_k_combine(sketch, {num_counters}) AS sketch",
    )
    estimates_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {num_counters})) AS (item_code, approx_entries)",
        "total_entries",
    )
    return estimates_df.dropna().filter(
        F.col("approx_entries") >= 0.75 * min_share * F.col("total_entries")
    )


def _group_by_with_salt(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` plus a salt, computed as the partition ID modulo ``_MERGE_GROUPS``."""
    return df.groupBy(
        *keys, (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    )
