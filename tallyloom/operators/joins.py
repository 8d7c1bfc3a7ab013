"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_KEY_HASH_COL = "_key_digest"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one or a few rows per key, tolerating key skew.

    No broadcast is forced: Spark broadcasts ``lookup_df`` if it is small, and otherwise splits any
    skewed partition of ``df`` across tasks. That skew join optimisation only applies when both sides come
    directly from a shuffle that no adjacent operator relies on. Adding a hash of the key to the join
    keys gives the join its own shuffles, so the optimisation can always apply. The hash also
    sorts faster than ids that share a long prefix.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    mismatched = [
        key
        for key in join_keys
        if df.schema[key].dataType != lookup_df.schema[key].dataType
    ]
    if mismatched:
        raise TypeError(
            f"join keys must have the same type on both sides: {', '.join(mismatched)}"
        )
    key_hash = F.xxhash64(*join_keys)
    joined = df.withColumn(_KEY_HASH_COL, key_hash).join(
        lookup_df.withColumn(_KEY_HASH_COL, key_hash), [_KEY_HASH_COL, *join_keys], how
    )
    return joined.drop(_KEY_HASH_COL)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def prevent_oversized_broadcast(df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Prevent Spark from planning a broadcast of a table whose measured size exceeds the session's threshold.

    Spark estimates sizes from compressed files, so millions of short ids can look like a few megabytes.
    A union with an empty DataFrame of unknown size invalidates that estimate without forcing a join
    strategy: adaptive query execution then chooses one from runtime statistics.
    """
    spark = df.sparkSession
    if not 0 <= get_broadcast_threshold(spark) < size_in_bytes:
        return df
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
