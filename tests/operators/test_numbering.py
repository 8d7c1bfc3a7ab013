import random

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.numbering import RowNumberer, add_surrogate_key
from tallyloom.operators.slices import (
    MAX_BUCKETS,
    BUCKET_COL,
    RangeBucketer,
    task_count,
)
from tests.support.spark import collect_by_key, values

LABELS = [
    None,
    "",
    " ",
    "a",
    "B",
    "é",
    "Ｃ",
    "\U0001f9f5",
    'quote"\\',
    "line\nbreak",
    "E9",
    "E10",
]


@pytest.fixture(scope="module")
def labelled():
    """Return skewed (id, label) rows in which one label covers about a third of the data."""
    rng = random.Random(3)
    return [
        (row_id, rng.choice([*LABELS, *["hot"] * 6]))
        for row_id in rng.sample(range(10**6), 20_000)
    ]


@pytest.mark.parametrize("partitions", [1, 13])
def test_keys_follow_byte_order_with_nulls_last_regardless_of_partitioning(
    spark, labelled, partitions
):
    df = spark.createDataFrame(labelled, "id int, label string").repartition(partitions)
    sorted_rows = sorted(
        labelled, key=lambda row: (row[1] is None, (row[1] or "").encode(), row[0])
    )
    expected = {row_id: key for key, (row_id, _) in enumerate(sorted_rows, 1)}
    assert (
        collect_by_key(add_surrogate_key(df, ["label", "id"], "key"), "id", "key")
        == expected
    )


@pytest.mark.parametrize("like", [(0, 0), (-9000, -10), (400, 600)])
def test_unrepresentative_bucket_boundaries_do_not_change_keys(spark, like):
    numbered_df = RowNumberer(spark.range(5000), ["id"], like=spark.range(*like)).apply(
        spark.range(5000), "key"
    )
    assert collect_by_key(numbered_df, "id", "key") == {
        row_id: row_id + 1 for row_id in range(5000)
    }


@pytest.mark.parametrize("like_rows", [0, 3, 10**9])
def test_inaccurate_row_count_estimate_does_not_change_keys(spark, like_rows):
    numbered_df = RowNumberer(spark.range(20), ["id"], like_rows=like_rows).apply(
        spark.range(20), "key"
    )
    assert collect_by_key(numbered_df, "id", "key") == {
        row_id: row_id + 1 for row_id in range(20)
    }


def test_lookups_use_left_join_semantics(spark, labelled):
    df = spark.createDataFrame(labelled, "id int, label string")
    ranks = {"hot": 1, "": 2, "é": 3, "unused": 4}
    lookup_df = spark.createDataFrame(
        [*ranks.items(), (None, 5)], "label string, rank int"
    )
    numbered_df = RowNumberer(df, ["id"], per_task=2).apply(
        df, "key", {"label": lookup_df}
    )
    expected = {
        row_id: (key, ranks.get(label))
        for key, (row_id, label) in enumerate(sorted(labelled), 1)
    }
    assert collect_by_key(numbered_df, "id", "key", "rank") == expected


@pytest.mark.parametrize("count", [0, 1, 2])
def test_handles_empty_and_tiny_tables(spark, count):
    numbered_df = add_surrogate_key(spark.range(count), ["id"], "key")
    assert numbered_df.dtypes == [("key", "bigint"), ("id", "bigint")]
    assert sorted(values(numbered_df, "key")) == list(range(1, count + 1))


def test_duplicate_rows_get_consecutive_keys(spark):
    df = spark.range(3000).selectExpr("id div 1000 AS value")
    assert sorted(values(add_surrogate_key(df, ["value"], "key"))) == [
        (n + 1, n // 1000) for n in range(3000)
    ]


def test_hot_key_is_split_into_small_buckets_despite_identical_timestamps(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2026-03-14 10:00:00.000001' AS time"
    df = spark.range(90_000).selectExpr(
        "if(id < 30000, -1, id) AS owner", timestamp_expr, "id"
    )
    bucketed_df = RangeBucketer(df, ["owner"], ["time", "id"], per_task=4).assign(df)
    assert (
        bucketed_df.groupBy("owner", BUCKET_COL).count().agg(F.max("count")).first()[0]
        < 90_000 / 20
    )


def test_buckets_stay_ordered_at_max_bucket_count(spark, monkeypatch):
    monkeypatch.setattr("tallyloom.operators.slices.task_count", lambda *_: 10**6)
    df = spark.range(100_000)
    bucketer = RangeBucketer(df, [], ["id"])
    bucket_ids = values(bucketer.assign(df), BUCKET_COL)
    assert len(bucketer) == len(set(bucket_ids)) == MAX_BUCKETS
    assert bucket_ids == sorted(bucket_ids)


@pytest.mark.parametrize(
    ("rows", "cores", "tasks"), [(10**6, 8, 8), (10**6, 4000, 100), (10**10, 8, 20_000)]
)
def test_task_count_scales_with_cores_and_row_count(rows, cores, tasks):
    assert task_count(rows, cores) == tasks


def test_numbering_produces_balanced_partitions(spark):
    numbered_df = add_surrogate_key(
        spark.range(80_000).selectExpr("md5(string(id)) AS id"), ["id"], "key"
    )
    partition_sizes = values(
        numbered_df.groupBy(F.spark_partition_id()).agg(F.count("key").alias("rows")),
        "rows",
    )
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 13_000
