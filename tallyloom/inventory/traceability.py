"""Traceability for batches that are connected through production."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import alias_columns
from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import lookup_join


def build_production_edges(batch_ledger_df: DataFrame) -> DataFrame:
    """Build edges between the batches of each stock entry that both consumes and produces batches.

    All batches in such a voucher belong to one component. Linking each to a single anchor batch gives the
    same connectivity as pairing every input with every output, with only one edge per batch.
    """
    entries_df = batch_ledger_df.filter(
        "voucher_type = 'Stock Entry' AND voucher_no IS NOT NULL"
    )
    net_qty_df = (
        entries_df.groupBy("voucher_no", "batch_no")
        .agg(F.sum("actual_qty").alias("net"))
        .filter("net != 0")
    )
    vouchers_df = net_qty_df.groupBy("voucher_no").agg(
        *alias_columns(
            anchor=F.min("batch_no"), converts=F.expr("any(net < 0) AND any(net > 0)")
        )
    )
    edges_df = lookup_join(
        net_qty_df, vouchers_df.filter("converts"), "voucher_no", "inner"
    )
    return edges_df.filter("batch_no != anchor").selectExpr(
        "batch_no AS a", "anchor AS b"
    )


def batch_recall_groups(ledger_df: DataFrame) -> DataFrame:
    """Return the ID (lowest batch number) and size of each batch's recall group, i.e. its connected component."""
    batch_ledger_df = ledger_df.filter("batch_no != ''")
    components_df = connected_components(build_production_edges(batch_ledger_df)).toDF(
        "batch_no", "component"
    )
    groups_df = components_df.groupBy("component").agg(
        *alias_columns(lowest=F.min("batch_no"), size=F.count("*"))
    )
    batch_groups_df = lookup_join(components_df, groups_df, "component", "inner")
    batches_df = (
        batch_ledger_df.select("batch_no")
        .distinct()
        .join(batch_groups_df, "batch_no", "left")
    )
    return batches_df.selectExpr(
        "batch_no",
        "coalesce(lowest, batch_no) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
