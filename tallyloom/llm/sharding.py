"""Bin-pack groups of rows into shards using best-fit decreasing, without splitting any group.

Groups are placed in descending size order, each in the shard with the least free space that still fits it.
Groups of equal size are interchangeable, so the plan is computed from a size histogram and specifies how many
groups of each size go to each shard. Spark ranks the groups within each size and joins them to that plan.
This packs the whole table globally without collecting any row or group to the driver.

Sizes are rounded up to 14 significant bits, which bounds the histogram at 420,000 entries for any
table. Sizes below 16,384 are exact, and above that rounding leaves at most 0.013% of a shard unused.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column
from tallyloom.llm.frames import unwrap_rows
from tallyloom.llm.ordered_set import OrderedSet
from tallyloom.llm.storage import materialize
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.split_window import BucketedWindow
from tallyloom.sources.scratch import temporary_folder

Histogram = dict[int, int]

_SIZE_BITS = 14
_RANKS_PER_JOIN_KEY = 256


class Placement(NamedTuple):
    """An assignment of ``count`` groups of a given ``size`` to ``shard``, starting at zero-based rank ``first``."""

    size: int
    first: int
    count: int
    shard: int


def shard_by_capacity(
    df: DataFrame, group_key: ColumnOrName, size: ColumnOrName, capacity: int
) -> DataFrame:
    """Pack rows into as few shards of ``capacity`` as the heuristic allows, co-locating rows by ``group_key``.

    Adds a zero-based ``shard`` and ``slot``, the row's zero-based position in the shard in pseudorandom order.
    Existing columns with those names are replaced. A group that exceeds the capacity gets its own shard. Null
    keys form one group, null or negative sizes count as 0, and duplicate rows each get a slot. Groups of equal
    size are placed in a deterministic order, and best-fit ties go to the lowest shard id. All columns are
    shuffled twice, so drop any unneeded wide columns first.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    return _assign_shards(
        df, group_key, size, lambda histogram: best_fit_decreasing(histogram, capacity)
    )


def shard_evenly(
    df: DataFrame, group_key: ColumnOrName, size: ColumnOrName, shard_count: int
) -> DataFrame:
    """Like ``shard_by_capacity``, but with ``shard_count`` shards sized at a lower bound on the required capacity.

    A group that fits nowhere goes to the least-loaded shard, so shard sizes differ by at most the largest group.
    """
    if shard_count < 1:
        raise ValueError("shards must be at least 1")
    return _assign_shards(
        df,
        group_key,
        size,
        lambda histogram: best_fit_decreasing(
            histogram, _mean_shard_size(histogram, shard_count), shard_count
        ),
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows with ``shard`` and ``slot`` columns to a new Parquet directory, partitioned by shard.

    Reading a shard's files in name order yields its rows in slot order. A large shard is written by multiple tasks.
    """
    df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def best_fit_decreasing(
    histogram: Histogram, capacity: int, max_shards: int | None = None
) -> Iterator[Placement]:
    """Yield shard placements for a histogram of group sizes.

    The best-fit shard for one group remains the best fit until it cannot hold another of that size,
    so those groups are assigned in a single step.
    """
    shards_by_free_space = OrderedSet()
    shard_count = 0
    for size, total in sorted(histogram.items(), reverse=True):
        placed = 0
        while placed < total:
            best_fit = shards_by_free_space.ceiling((size, 0))
            if best_fit or shard_count == max_shards:
                free_space, shard = best_fit or shards_by_free_space.greatest()
                shards_by_free_space.remove((free_space, shard))
            else:
                free_space = capacity
                shard = shard_count
                shard_count = shard_count + 1
            count = min(total - placed, max(free_space // size, 1)) if size else total
            shards_by_free_space.add((free_space - count * size, shard))
            yield Placement(size, placed, count, shard)
            placed += count


def _mean_shard_size(histogram: Histogram, shard_count: int) -> int:
    """Return the mean shard size, excluding oversized groups that need a shard of their own."""
    total = sum(size * count for size, count in histogram.items())
    for size, count in sorted(histogram.items(), reverse=True):
        if size * shard_count <= total:
            break
        total = total - size * count
        shard_count = shard_count - count
    return total // shard_count


def _assign_shards(
    df: DataFrame,
    group_key: ColumnOrName,
    size: ColumnOrName,
    pack: Callable[[Histogram], Iterator[Placement]],
) -> DataFrame:
    keyed_rows = df.select(
        F.struct("*").alias("row"),
        F.struct(as_column(group_key).alias("value")).alias("group"),
        F.greatest(as_column(size).cast("long"), F.lit(0)).alias("size"),
        F.monotonically_increasing_id().alias("number"),
    )
    with temporary_folder(df.sparkSession) as scratch_dir:
        keyed_rows = materialize(keyed_rows, scratch_dir)
        totals = keyed_rows.groupBy("group").agg(F.sum("size").alias("total"))
        groups = materialize(
            totals.select("group", _round_up_size("total").alias("size")), scratch_dir
        )
        sharded = lookup_join(
            keyed_rows.drop("size"), _place_groups(groups, pack), "group", "inner"
        )
        sharded = materialize(
            sharded.select(
                "row", "shard", F.xxhash64(F.to_json("row")).alias("draw"), "number"
            )
        )
    with_slots = BucketedWindow(sharded, ["shard"], ["draw", "number"]).preceding(
        sharded, sums={"slot": F.lit(1)}
    )
    return unwrap_rows(with_slots, shard=F.col("shard"), slot=F.col("slot"))


def _place_groups(
    groups: DataFrame, pack: Callable[[Histogram], Iterator[Placement]]
) -> DataFrame:
    """Assign a ``shard`` to each ``group``."""
    counts = groups.groupBy("size").count().toArrow()
    placements = list(pack(dict(zip(*counts.to_pydict().values(), strict=True))))
    columns = {
        name: [getattr(placement, name) for placement in placements]
        for name in Placement._fields
    }
    plan = groups.sparkSession.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.int64())))
    )
    # One size can span thousands of shards, so add a rank bucket to the join key to limit fan-out per group.
    rank_buckets = f"sequence(first div {_RANKS_PER_JOIN_KEY}, (first + count - 1) div {_RANKS_PER_JOIN_KEY})"
    plan = plan.withColumn("stretch", F.explode(F.expr(rank_buckets)))
    rank_window = BucketedWindow(
        groups, ["size"], [F.xxhash64("group"), F.to_json("group")]
    )
    ranked = rank_window.preceding(groups, sums={"rank": F.lit(1)})
    ranked = ranked.withColumn("stretch", F.expr(f"rank div {_RANKS_PER_JOIN_KEY}"))
    matched = lookup_join(ranked, plan, ["size", "stretch"], "inner").filter(
        "rank >= first AND rank < first + count"
    )
    return matched.select("group", F.col("shard").cast("int"))


def _round_up_size(size_column: str) -> Column:
    """Round ``size_column`` up to ``_SIZE_BITS`` significant bits."""
    unit = f"shiftleft(1L, greatest(length(bin({size_column})) - {_SIZE_BITS}, 0))"
    return F.expr(f"({size_column} + {unit} - 1) div {unit} * {unit}")
