"""Running totals and nearest non-null values over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName
from tallyloom.operators.slices import BUCKET_COL, RangeBucketer

# Buckets are hash-partitioned, so each task needs several small ones for the load to balance.
_BUCKETS_PER_TASK = 4


class BucketedWindow:
    """An ordered window that distributes each large group across multiple tasks.

    A standard window processes each group in a single task. This one splits large groups into range
    buckets, scans each bucket independently, and carries over the results of preceding buckets from a
    per-bucket summary. Only groups that contain a boundary are summarised, so the summary has fewer than
    ``2 * MAX_BUCKETS`` rows regardless of data size, and is broadcast.

    ``order_by`` is ascending with nulls first and should be unique within a group. The boundaries are
    sampled from ``like`` and are valid for any DataFrame with the same group and order columns.
    """

    def __init__(
        self,
        like: DataFrame,
        group_cols: Sequence[str],
        order_by: Sequence[ColumnOrName],
    ) -> None:
        self._groups = list(group_cols)
        self._order_by = list(order_by)
        self._slices = RangeBucketer(like, group_cols, order_by, _BUCKETS_PER_TASK)

    def preceding(
        self,
        df: DataFrame,
        sums: Mapping[str, Column] | None = None,
        nearest: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add columns computed over the preceding rows in each group, excluding the current row.

        Each entry of ``sums`` adds a running total, or 0 if there are no preceding values. Each entry of
        ``nearest`` adds the closest non-null value, or null if there is none.
        """
        return self._scan(df, sums or {}, nearest or {}, backwards=False)

    def following(
        self,
        df: DataFrame,
        sums: Mapping[str, Column] | None = None,
        nearest: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add columns computed over the following rows in each group. See ``preceding``."""
        return self._scan(df, sums or {}, nearest or {}, backwards=True)

    def _scan(
        self,
        df: DataFrame,
        sums: Mapping[str, Column],
        nearest: Mapping[str, Column],
        backwards: bool,
    ) -> DataFrame:
        direction, nearest_agg = (F.desc, F.min_by) if backwards else (F.asc, F.max_by)
        join_key = F.struct(*self._groups, BUCKET_COL).alias("_part")

        def build_running_exprs(window: WindowSpec) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            totals = {name: F.sum(name).over(frame) for name in sums}
            return totals | {
                name: F.last(name, ignorenulls=True).over(frame) for name in nearest
            }

        bucketed = self._slices.assign(df).withColumns({**sums, **nearest})
        bucket_summary = (
            bucketed.filter(self._slices.is_cut)
            .groupBy(BUCKET_COL, *self._groups)
            .agg(
                *(F.sum(name).alias(name) for name in sums),
                *(
                    nearest_agg(
                        name, F.when(F.isnotnull(name), self._slices.position)
                    ).alias(name)
                    for name in nearest
                ),
            )
        )
        carryover_exprs = build_running_exprs(
            Window.partitionBy(*self._groups).orderBy(direction(BUCKET_COL))
        )
        carryover = bucket_summary.withColumns(carryover_exprs).select(
            join_key, F.struct(*sums, *nearest).alias("_inherited")
        )

        bucket_window = Window.partitionBy(
            F.xxhash64(*self._groups, BUCKET_COL), *self._groups, BUCKET_COL
        )
        bucket_exprs = build_running_exprs(
            bucket_window.orderBy(*map(direction, self._order_by))
        )
        joined = (
            bucketed.withColumns(bucket_exprs)
            .select("*", join_key)
            .join(F.broadcast(carryover), "_part", "left")
        )
        combined_exprs = {
            name: F.zeroifnull(name) + F.zeroifnull(f"_inherited.{name}")
            for name in sums
        }
        combined_exprs |= {
            name: F.coalesce(name, f"_inherited.{name}") for name in nearest
        }
        return joined.withColumns(combined_exprs).drop(
            "_part", "_inherited", BUCKET_COL
        )
