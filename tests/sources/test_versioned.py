import random

import pytest

from tallyloom.errors import IncompleteTableError
from tallyloom.sources.versioned import AppendTable, UpsertTable
from tests.support.spark import inject_read_failure, collect_by_key, values


def create_prices_df(spark, prices_by_id):
    return spark.createDataFrame(prices_by_id.items(), "id int, price int")


@pytest.mark.parametrize(("size", "copied_anew"), [(5, True), (1000, False)])
def test_upserts_keep_latest_value_per_key_across_compactions(
    spark, target, size, copied_anew
):
    rng = random.Random(17)
    table = UpsertTable(spark, target, ["id"], max_changes=2)
    expected = dict.fromkeys(range(size), 0)
    table.upsert(create_prices_df(spark, expected))
    for _ in range(7):
        changes = {
            rng.randrange(-3, 10): rng.choice([None, 1, 2, 3])
            for _ in range(rng.randrange(1, 6))
        }
        table.upsert(create_prices_df(spark, changes))
        expected |= changes
        assert collect_by_key(table.read(), "id", "price") == expected
    assert len(table.layers()) <= 3
    assert (f"{target}/0000000000" in table.superseded()) == copied_anew
    assert not any(
        f"{stale_dir}/" in path
        for stale_dir in table.superseded()
        for path in table.read().inputFiles()
    )


def test_failed_upsert_leaves_previous_version_readable(spark, target):
    table = UpsertTable(spark, target, ["id"])
    table.upsert(create_prices_df(spark, {1: 10}))
    with pytest.raises(Exception, match="power cut"):
        table.upsert(inject_read_failure(create_prices_df(spark, {1: 20})))
    assert values(table.read()) == [(1, 10)]
    table.upsert(create_prices_df(spark, {1: 30}))
    assert values(table.read()) == [(1, 30)]


def test_append_is_idempotent_per_version(spark, target):
    table = AppendTable(spark, target)
    for version in (0, 1, 1):
        table.append(spark.range(version, version + 1), version)
    assert sorted(values(table.read())) == [0, 1]


def test_reading_table_without_versions_raises(spark, target):
    assert not AppendTable(spark, target).exists()
    with pytest.raises(IncompleteTableError):
        AppendTable(spark, target).read()


def test_key_lookup_prunes_files(spark, target):
    table = UpsertTable(spark, target, ["id"], sorted_by="id", file_rows=1000)
    table.upsert(
        spark.range(50_000).selectExpr("int(id * 7 % 50000) AS id", "0 AS price")
    )
    table.upsert(create_prices_df(spark, {5: 1, 20_000: 1}))
    matched_df = table.matching(
        create_prices_df(spark, {5: 9, 6: 9, 49_999: 9, -1: 9, None: 9})
    )
    assert collect_by_key(matched_df, "id", "price") == {5: 1, 6: 0, 49_999: 0}
    assert len(matched_df.inputFiles()) == 3 and len(table.read().inputFiles()) > 50
    assert collect_by_key(
        table.matching(create_prices_df(spark, {5: 9}), version=0), "id", "price"
    ) == {5: 0}


def test_lookup_returns_all_rows_for_key_spanning_multiple_files(spark, target):
    table = AppendTable(spark, target, sorted_by="id", file_rows=100)
    table.append(
        spark.range(900).selectExpr(
            "int(if(id % 3 = 0, 400, id + 1000)) AS id", "int(id) AS price"
        ),
        0,
    )
    assert table.matching(create_prices_df(spark, {400: 0})).count() == 300


def test_compacts_small_appends_without_rewriting_large_base_layer(spark, target):
    table = AppendTable(spark, target, max_changes=3)
    table.append(spark.range(-1000, 1), 0)
    for version in range(1, 10):
        table.append(spark.range(version, version + 1), version)
    assert sorted(values(table.read())) == list(range(-1000, 10))
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 4
    assert table.layers()[0] == "0000000000"
