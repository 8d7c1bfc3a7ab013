"""Select the first, last or top N rows without shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest. Nulls sort lowest.

    Partial aggregation means each task emits one candidate per key, regardless of skew.
    All columns of ``df`` are shuffled with the candidate, so select only the required ones first.
    """
    return _deduplicate_by_key(df, keys, order_by, F.max)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts lowest. See ``last_per_key``."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def top(df: DataFrame, n: int, rank_by: str, tiebreakers: Sequence[str]) -> DataFrame:
    """Return the ``n`` rows with the highest ``rank_by``, ranked in ``place``. Nulls always sort last."""
    sort_cols = [
        F.desc_nulls_last(rank_by),
        *(F.asc_nulls_last(name) for name in tiebreakers),
    ]
    top_df = df.orderBy(*sort_cols).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Keep one row per key by aggregating a struct of the sort columns, then the rest as deterministic tiebreakers."""
    value_cols = [name for name in df.columns if name not in keys]
    sort_col_names = {column for column in order_by if isinstance(column, str)}
    candidate = F.struct(
        *order_by, *(name for name in value_cols if name not in sort_col_names)
    )
    # Structs use sort-based aggregation; a leading hash lets nearly every key comparison short-circuit.
    deduplicated = df.groupBy(F.xxhash64(*keys), *keys).agg(
        agg_func(candidate).alias("_picked")
    )
    return deduplicated.selectExpr(*keys, *(f"_picked.{name}" for name in value_cols))
