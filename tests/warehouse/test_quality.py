"""Verify that each data quality check with a failure condition fails on a corrupted copy of a stored mart."""

import pytest
from pyspark.sql import functions as F

from tallyloom.quality import FAIL, PASS, WARNING
from tallyloom.quality.keys import UniqueKey, check_orphan_keys, check_unique_keys
from tallyloom.quality.load import (
    check_key_cardinality,
    check_submitted,
    count_rows_by_layer,
)
from tallyloom.quality.queries import validate_warehouse_load
from tallyloom.quality.readiness import check_snapshot, validate_readiness
from tallyloom.sources.folder import TableFolder
from tallyloom.warehouse import tables
from tallyloom.warehouse.mart import StoredMart
from tallyloom.warehouse.storage import open_mart
from tests.support.exports import customer, ledger_entry, invoice, item, line
from tests.support.spark import collect_by_key, values


@pytest.fixture(scope="module")
def stored(spark, messy_warehouse):
    return open_mart(spark, messy_warehouse)


@pytest.fixture
def one_customer_left(spark, messy_warehouse, stored):
    class CorruptedFolder(TableFolder):
        def read(self, name):
            return (
                super()
                .read(name)
                .filter("customer_key = 1" if name == tables.DIM_CUSTOMER else "true")
            )

    return StoredMart(
        CorruptedFolder(spark, f"{messy_warehouse}/mart"), stored.staging, stored.as_of
    )


@pytest.mark.parametrize(
    ("fact", "column", "damage", "check", "status"),
    [
        (tables.SHORTAGES, "item_code", "NULL", "null_id", FAIL),
        (tables.SHORTAGES, "item_key", "-1", "orphan_key", WARNING),
        (tables.SHORTAGES, "current_qty", "5", "flag_consistency", FAIL),
        (tables.ORDER_READINESS, "order_id", "NULL", "null_id", FAIL),
        (tables.ORDER_READINESS, "customer_key", "-1", "orphan_key", WARNING),
        (tables.ORDER_READINESS, "is_overdue", "NULL", "flag_consistency", FAIL),
        (tables.ITEM_READINESS, "item_code", "NULL", "null_id", FAIL),
        (tables.ITEM_READINESS, "readiness_status", "'DONE'", "valid_status", FAIL),
        (tables.ITEM_READINESS, "stock_readiness_score", "100.1", "score_range", FAIL),
        (tables.WORK_ORDER_READINESS, "work_order_id", "NULL", "null_id", FAIL),
        (tables.WORK_ORDER_READINESS, "item_key", "-1", "orphan_key", WARNING),
        (tables.WORK_ORDER_READINESS, "days_overdue", "0", "flag_consistency", FAIL),
        (tables.PURCHASE_READINESS, "po_id", "NULL", "null_id", FAIL),
        (tables.PURCHASE_READINESS, "item_key", "-1", "orphan_key", WARNING),
        (tables.PURCHASE_READINESS, "fulfillment_status", "NULL", "valid_status", FAIL),
        (tables.PURCHASE_READINESS, "days_pending", "3", "flag_consistency", FAIL),
    ],
)
def test_snapshot_checks_detect_corruption(stored, fact, column, damage, check, status):
    df = stored.table(fact)
    before = collect_by_key(check_snapshot(fact, df), "check_name", "found")
    after = collect_by_key(
        check_snapshot(fact, df.withColumn(column, F.expr(damage))),
        "check_name",
        "found",
        "status",
    )
    assert after[check][0] > before[check]
    assert after[check][1] == status


def test_only_work_order_and_purchase_snapshots_may_be_empty(stored):
    report = validate_readiness(
        {name: stored.table(name).limit(0) for name in tables.READINESS_FACTS}
    )
    assert set(
        values(report.filter(F.col("status") != PASS), "fact", "check_name")
    ) == {
        ("material_shortage", "row_count"),
        ("sales_order_readiness", "row_count"),
        ("item_master_readiness", "row_count"),
    }


def test_missing_dimension_rows_produce_orphan_keys(one_customer_left):
    orphans_df = check_orphan_keys(one_customer_left).filter("orphan_keys > 0")
    assert set(values(orphans_df, "fact", "dimension")) == {
        ("invoice_line", "customer"),
        ("order_line", "customer"),
    }


def test_missing_dimension_rows_fail_cardinality_check(one_customer_left):
    report = check_key_cardinality(one_customer_left)
    assert collect_by_key(report, "entity", "status") == {
        "Customers": FAIL,
        "Items": PASS,
        "Warehouses": PASS,
    }


def test_load_without_orders_fails_submitted_check(mart):
    report = check_submitted(mart(sales_invoice=[invoice()]).staging)
    assert collect_by_key(report, "entity", "status") == {
        "Sales Invoices": PASS,
        "Sales Orders": FAIL,
    }


def test_null_and_duplicate_keys_are_counted_separately(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 1), (1, 1), (1, 2), (2, None), (2, None)], "a int, b int"
    )
    keys = [
        UniqueKey("pairs", "primary", df, ["a", "b"]),
        UniqueKey("none", "primary", df.limit(0), ["a"]),
    ]
    assert collect_by_key(
        check_unique_keys(keys),
        "table_name",
        "row_count",
        "null_keys",
        "repeated_keys",
        "status",
    ) == {
        "pairs": (6, 2, 1, FAIL),
        "none": (0, 0, 0, PASS),
    }


def test_primary_and_business_keys_are_checked_separately(spark):
    df = spark.createDataFrame(
        [(1, "x"), (2, "x"), (None, "y"), (3, None), (4, None)], "a int, b string"
    )
    report = check_unique_keys(
        [UniqueKey("t", "primary", df, ["a"]), UniqueKey("t", "business", df, ["b"])]
    )
    expected = {"primary": (5, 1, 0), "business": (5, 2, 1)}
    assert (
        collect_by_key(report, "key_kind", "row_count", "null_keys", "repeated_keys")
        == expected
    )


def test_stored_layers_are_counted_independently(one_customer_left):
    counts = collect_by_key(
        count_rows_by_layer(one_customer_left).filter("entity = 'Customers'"),
        "section",
        "row_count",
    )
    assert counts["Raw Layer"] > counts["Staging"] > counts["Mart"] == 1


def test_validation_prints_ten_row_fact_samples_with_dimension_names(
    spark, export, capsys
):
    path = export(
        customer_master=[customer(customer_name="Corner Shop")],
        item_master=[item(item_name="Shirt")],
        sales_invoice=[invoice()],
        sales_invoice_item=[line(f"L{i:02}", "V1") for i in range(12)],
        stock_ledger_entry=[ledger_entry(f"E{i:02}") for i in range(12)],
    )
    validate_warehouse_load(spark, path)
    output = capsys.readouterr().out
    assert (output.count("|Corner Shop"), output.count("|Shirt")) == (10, 20)
    assert "|L09" in output and "|E09" in output and "|L10" not in output
