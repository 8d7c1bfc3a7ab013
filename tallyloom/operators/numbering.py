"""Consecutive row numbers without a single-partition sort."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import nulls_highest
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.slices import BUCKET_COL, RangeBucketer


class RowNumberer:
    """Assign consecutive row numbers from 1 in ascending order, nulls last.

    Rows are split into range buckets and counted per bucket, which reads only the sort columns. Each
    bucket can then be numbered by a separate task, offset by the row count of the preceding buckets.
    Tied rows share a bucket, so end ``order_by`` with a unique id.

    ``like`` is an optional cheaper table with a similar sort key distribution to sample bucket boundaries
    from, and ``like_rows`` is its row count, if known. Neither affects the row numbers.

    Each task numbers ``per_task`` buckets, or just one when it needs the memory for lookups.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        like: DataFrame | None = None,
        like_rows: int | None = None,
        per_task: int = 1,
    ) -> None:
        self._order = [F.asc_nulls_last(column) for column in order_by]
        self._like = rows if like is None else like
        self._slices = RangeBucketer(
            self._like, (), nulls_highest(*order_by), per_task, like_rows
        )
        self._per_task = per_task
        bucket_counts = dict(
            self._slices.assign(rows).groupBy(BUCKET_COL).count().collect()
        )
        *self._offsets, self.row_count = accumulate(
            (bucket_counts.get(i, 0) for i in range(len(self._slices))), initial=0
        )

    def apply(
        self,
        rows: DataFrame,
        output_col: str,
        lookups: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Prepend the row number column. ``rows`` must be the rows that were counted, but may have other columns.

        ``lookups`` maps join keys to tables that are left-joined without another shuffle of ``rows``.
        ``like`` must then also contain these keys, and at least the rows that were counted.
        """
        buckets_per_task = 1 if lookups else self._per_task
        offsets = self._offsets[::buckets_per_task]
        bucketed = self._slices.assign(rows).withColumn(
            BUCKET_COL, F.expr(f"int({BUCKET_COL} div {buckets_per_task})")
        )
        partitioned = bucketed.repartitionById(len(offsets), F.col(BUCKET_COL))
        for join_key, lookup_df in (lookups or {}).items():
            partitioned = partitioned.join(
                self._dealt_to_slices(lookup_df, join_key),
                [BUCKET_COL, join_key],
                "left",
            )
        offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[
            F.col(BUCKET_COL)
        ]
        row_number = offset + F.row_number().over(
            Window.partitionBy(BUCKET_COL).orderBy(*self._order)
        )
        return partitioned.select(row_number.alias(output_col), "*").drop(BUCKET_COL)

    def _dealt_to_slices(self, lookup_df: DataFrame, join_key: str) -> DataFrame:
        """Co-partition the rows of ``lookup_df`` with each bucket that references them.

        A bucket has at most one key per row, regardless of lookup size or skew, so a shuffle hash join is safe.
        """
        bucket_keys = (
            self._slices.assign(self._like).select(BUCKET_COL, join_key).distinct()
        )
        return (
            lookup_join(bucket_keys, lookup_df, join_key, "inner")
            .repartitionById(len(self._slices), F.col(BUCKET_COL))
            .hint("shuffle_hash")
        )


def add_surrogate_key(
    rows: DataFrame, order_by: Sequence[str], key_col: str
) -> DataFrame:
    """Prepend a surrogate key ``key_col`` that numbers the rows from 1, sorted by ``order_by``."""
    return RowNumberer(rows, order_by).apply(rows, key_col)
