import pytest
from pyspark.sql import functions as F

from tallyloom.operators.joins import (
    prevent_oversized_broadcast,
    lookup_join,
    union_all,
)
from tallyloom.sources.folder import TableFolder
from tests.support.spark import (
    collect_by_key,
    get_physical_plan,
    create_session_with_conf,
    values,
)

# Scale down the thresholds so Spark plans a few megabytes of test data as it would terabytes.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def test_null_and_unknown_join_keys_do_not_match(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id int, code string")
    lookup_df = spark.createDataFrame(
        [("a", "known"), (None, "blank")], "code string, label string"
    )
    assert collect_by_key(lookup_join(df, lookup_df, "code"), "id", "label") == {
        1: "known",
        2: None,
        3: None,
    }
    assert values(lookup_join(df, lookup_df, "code", "inner"), "id") == [1]
    assert sorted(values(lookup_join(df, lookup_df, "code", "left_anti"), "id")) == [
        2,
        3,
    ]


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


def test_skew_join_splits_hot_key_even_with_aggregated_lookup(spark):
    session = create_session_with_conf(spark, CLUSTER_LIKE_CONF)
    df = session.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS code", "md5(string(id)) AS note"
    )
    joined_df = lookup_join(df, df.groupBy("code").count(), "code", "inner")
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_distinct("note").alias("rows")
    )
    assert (
        max(row_count for _, row_count in partition_counts_df.collect()) < 300_000 / 10
    )
    assert "skew=true" in get_physical_plan(partition_counts_df)


@pytest.mark.parametrize(
    ("limit", "broadcast"), [("128m", True), ("10m", False), ("1m", False)]
)
def test_key_table_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, target, limit, broadcast
):
    session = create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": limit}
    )
    folder = TableFolder(session, target)
    code_expr = "concat('ITEM-', id % 600000) AS code"
    folder.replace(
        "keys",
        session.range(600_000).selectExpr(code_expr, "id AS key"),
        measure_text=True,
    )
    size_bytes = folder.size("keys").in_bytes(["code", "key"])
    joined_df = lookup_join(
        session.range(10**9).selectExpr(code_expr),
        prevent_oversized_broadcast(folder.read("keys"), size_bytes),
        "code",
    )
    assert size_bytes == pytest.approx(600_000 * 40, rel=0.01)
    assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast


def test_broadcast_guard_lets_aqe_choose_join_strategy(spark):
    session = create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    )
    joined_df = lookup_join(
        session.range(9000),
        prevent_oversized_broadcast(session.range(100), 10**9),
        "id",
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert len(joined_df.collect()) == 9000
    assert "ShuffledHashJoin" in get_physical_plan(joined_df)


def test_union_fills_missing_columns_with_null(spark):
    input_dfs = [spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 3 AS c, 4 AS a")]
    assert values(union_all(input_dfs)) == [(1, 2, None), (4, None, 3)]
