"""Hierarchical subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import union_all


def rollup_subtotals(
    df: DataFrame, levels: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate at every prefix of ``levels``, always including the grand total.

    ``depth`` is the number of levels a row is grouped by, which distinguishes a subtotal from a null key.
    Spark's rollup returns no grand total for empty input, so an all-null padding row is added. The
    aggregates must ignore that row, as anything but ``count(*)`` does.
    """
    padded = union_all([df, df.sparkSession.sql("SELECT true AS _padding")])
    depth = F.expr(f"{len(levels)} - bit_count(grouping_id()) AS depth")
    rollup_df = padded.rollup(*levels).agg(
        depth, F.expr("any(_padding IS NULL) AS _occurs"), *aggregates
    )
    subtotals = rollup_df.filter("_occurs OR depth = 0").drop("_occurs")
    return subtotals.select(
        "depth", *(name for name in subtotals.columns if name != "depth")
    )
