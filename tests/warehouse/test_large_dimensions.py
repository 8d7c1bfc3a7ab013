"""Tests for fact tables whose dimensions are too large to broadcast."""

import pytest

from tallyloom.plans.build import build_mart
from tallyloom.quality.queries import check_orphan_keys
from tallyloom.sources.folder import TableFolder
from tallyloom.warehouse import tables
from tallyloom.warehouse.storage import DEFAULT_AS_OF, open_mart, open_staging
from tests.support.compare import assert_same_rows
from tests.support.exports import ledger_entry, item, warehouse
from tests.support.spark import (
    collect_by_key,
    count_shuffled_rows,
    create_session_with_conf,
)


@pytest.fixture(scope="module")
def session(spark):
    return create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture
def busy_ledger(export):
    entries = [ledger_entry(f"E{i:04}", item_code=f"I{i % 3}") for i in range(5000)]
    return export(
        item_master=[item("I0"), item("I1")],
        warehouse_master=[warehouse()],
        stock_ledger_entry=entries,
    )


@pytest.fixture
def odd_ledger(export):
    return export(
        item_master=[
            item(),
            item(),
            item("I2", item_code="I1"),
            item("I3", item_code=None),
            item(""),
        ],
        warehouse_master=[warehouse(), warehouse("W2"), warehouse("W2")],
        stock_ledger_entry=[
            ledger_entry("E1"),
            ledger_entry("E1"),
            ledger_entry("E2", item_code=None, warehouse=None, posting_date=None),
            ledger_entry(
                "E3",
                item_code="unknown",
                warehouse="unknown",
                posting_date="2019-12-31",
            ),
            ledger_entry("E4", item_code="", warehouse="W2"),
            ledger_entry(None),
        ],
    )


def test_ledger_is_shuffled_once(session, busy_ledger):
    movements_df = open_mart(session, busy_ledger).table(tables.MOVEMENTS)
    assert 5000 <= count_shuffled_rows(session, movements_df.collect) < 5500


@pytest.mark.parametrize("data", ["messy_export", "empty_export"])
def test_stored_facts_match_broadcast_join_results(
    request, spark, session, target, data
):
    path = request.getfixturevalue(data)
    names = tables.TRANSACTION_FACTS
    stored = build_mart(
        open_staging(session, path),
        TableFolder(session, target),
        DEFAULT_AS_OF,
        names=names,
    )
    derived = open_mart(spark, path)
    for name in names:
        actual = stored.table(name).drop(
            tables.LOAD_TIME_COL, tables.YEAR_PARTITION_COL
        )
        expected = derived.table(name)
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual, expected)


def test_null_and_duplicate_id_handling_matches_broadcast_join(
    spark, session, odd_ledger
):
    actual, expected = (
        open_mart(spark_session, odd_ledger).table(tables.MOVEMENTS)
        for spark_session in (session, spark)
    )
    # Surrogate keys may be assigned in any order among rows with the same ID.
    assert_same_rows(actual.drop("fact_key"), expected.drop("fact_key"))
    assert_same_rows(
        actual.select("entry_id", "fact_key"), expected.select("entry_id", "fact_key")
    )


def test_orphan_check_does_not_shuffle_ledger_for_item_lookup(spark, export):
    session = create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}
    )
    master_tables = {
        "item_master": [item(f"I{i}") for i in range(1000)],
        "warehouse_master": [warehouse()],
    }

    def measure_shuffled_rows(entry_count):
        path = export(
            **master_tables,
            stock_ledger_entry=[ledger_entry(f"E{i}") for i in range(entry_count)],
        )
        return count_shuffled_rows(session, check_orphan_keys(session, path).collect)

    assert measure_shuffled_rows(20_000) - measure_shuffled_rows(1) < 20_000 / 4


def test_orphan_check_counts_rows_from_null_and_duplicate_ids(session, odd_ledger):
    report = check_orphan_keys(session, odd_ledger).filter("fact = 'stock_movement'")
    assert collect_by_key(
        report,
        "dimension",
        "fact_rows",
        "unresolved_rows",
        "unresolved_values",
        "orphan_keys",
    ) == {
        "item": (7, 2, 1, 0),
        "warehouse": (7, 2, 1, 0),
        "date": (7, 2, 1, 0),
    }
