"""Split ordered data into range buckets of roughly equal size for parallel processing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyloom.functions.columns import ColumnOrName, as_column

BUCKET_COL = "_slice"
MAX_BUCKETS = 2**15

_MAX_ROWS_PER_TASK = 500_000
_SAMPLES_PER_BUCKET = 128
_MAX_SAMPLES = 8 * MAX_BUCKETS

# Boundaries are serialised as JSON. If truncated to milliseconds, they could not split rows that share a timestamp.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


class RangeBucketer:
    """Assign rows to range buckets on ``(group_cols, order_by)``, using boundaries sampled from ``like``.

    The boundaries are embedded in the query plan as literals. A row's bucket therefore depends only on
    the row itself, and a task retried after executor loss gives the same result. The sample only affects
    how balanced the buckets are: with any boundaries, bucket ids never decrease along the sort order
    within a group.

    Buckets are sized so that ``per_task`` of them fill one task. ``is_cut`` is true for rows whose group
    contains a boundary. Pass ``like_rows``, the row count of ``like``, if known, to avoid counting it.
    """

    def __init__(
        self,
        like: DataFrame,
        group_cols: Sequence[str],
        order_by: Sequence[ColumnOrName],
        per_task: int = 1,
        like_rows: int | None = None,
    ) -> None:
        sort_cols = [*group_cols, *order_by]
        self.position = F.struct(
            *(
                as_column(column).alias(f"t{index}")
                for index, column in enumerate(sort_cols)
            )
        )
        group_hash = f"xxhash64({', '.join(group_cols)})" if group_cols else "0"
        sort_keys = like.select(
            self.position.alias("position"), F.expr(f"{group_hash} AS digest")
        )
        self._cuts_type = ArrayType(sort_keys.schema["position"].dataType)
        self._cuts = _sample_boundaries(
            sort_keys, like_rows or sort_keys.count(), per_task
        )
        split_group_hashes = ", ".join(
            sorted({f"{boundary.digest}L" for boundary in self._cuts})
        )
        self.is_cut: Column = F.expr(
            f"{group_hash} IN ({split_group_hashes})" if split_group_hashes else "false"
        )

    def __len__(self) -> int:
        return len(self._cuts) + 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``BUCKET_COL`` by binary search. Groups that contain no boundary stay in bucket 0."""
        bucketed = df.withColumns(
            {"_position": F.when(self.is_cut, self.position), BUCKET_COL: F.lit(0)}
        )
        sort_key = F.col("_position")
        node = F.col(BUCKET_COL)
        stride = len(self)
        while stride > 1:
            pivots_json = ",".join(
                boundary.json for boundary in self._cuts[stride // 2 - 1 :: stride]
            )
            pivot = F.from_json(
                F.lit(f"[{pivots_json}]"), self._cuts_type, _JSON_TIMESTAMP_OPTIONS
            )[node]
            # Minimise references to the previous level: Spark inlines each one when planning a join on the bucket.
            bucketed = bucketed.withColumn(
                BUCKET_COL, node * 2 + F.when(sort_key >= pivot, 1).otherwise(0)
            )
            stride //= 2
        return bucketed.drop("_position")


def task_count(row_count: int, cores: int) -> float:
    """Return enough tasks to cap rows per task, and at least one per core unless that would create tiny partitions."""
    return max(row_count / _MAX_ROWS_PER_TASK, min(cores, math.sqrt(row_count / 100)))


def _sample_boundaries(
    sort_keys: DataFrame, row_count: int, per_task: int
) -> list[Row]:
    """Return sorted, evenly spaced bucket boundaries: one fewer than a power of two, or none for empty input."""
    if not row_count:
        return []
    target_buckets = per_task * task_count(
        row_count, sort_keys.sparkSession.sparkContext.defaultParallelism
    )
    num_buckets = min(2 ** max(1, math.ceil(math.log2(target_buckets))), MAX_BUCKETS)
    sample_size = min(_SAMPLES_PER_BUCKET * num_buckets, _MAX_SAMPLES)
    sample_df = (
        sort_keys.sample(min(1.0, sample_size / row_count), seed=0)
        .orderBy("position")
        .limit(2 * sample_size)
    )
    sample = sample_df.select(
        F.to_json("position", _JSON_TIMESTAMP_OPTIONS).alias("json"), "digest"
    ).collect()
    return (
        [sample[index * len(sample) // num_buckets] for index in range(1, num_buckets)]
        if sample
        else []
    )
