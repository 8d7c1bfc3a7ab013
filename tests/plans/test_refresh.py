from datetime import date, datetime

import pytest

from tallyloom.errors import InvalidIdsError, StepFailedError
from tallyloom.plans.refresh import full_refresh
from tallyloom.plans.stage import write_staging
from tallyloom.quality.load import get_load_freshness
from tallyloom.sources.export import ExportSource
from tallyloom.sources.folder import TableFolder
from tallyloom.supply.queries import supply_demand_gap
from tallyloom.warehouse import tables
from tallyloom.warehouse.storage import WarehouseFolders, open_mart
from tests.support.compare import assert_same_rows
from tests.support.exports import (
    customer,
    invoice,
    item,
    line,
    order,
    purchase_order,
    write_export,
)
from tests.support.spark import collect_by_key, values

AS_OF = date(2026, 4, 1)
LOAD_TIME = datetime(2026, 4, 1, 2, 30)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@pytest.fixture(scope="module")
def reloaded(spark, messy_export, tmp_path_factory):
    """Load the messy export, overwrite it with a small one, and return the warehouse path and refresh result."""
    # The byte order mark in the order's customer ID is synthetic test data.
    small_export = write_export(
        tmp_path_factory.mktemp("small"),
        customer_master=[customer("C1")],
        item_master=[item()],
        sales_order=[
            order(customer=BYTE_ORDER_MARK + "C1", delivery_date="2026-03-30"),
            order("O2", customer="C2"),
        ],
        sales_order_item=[line("L1", "O1"), line("L2", "O2", qty=5)],
    )
    path = str(tmp_path_factory.mktemp("reloaded"))
    full_refresh(ExportSource(spark, messy_export), path, date(2026, 3, 1))
    return path, full_refresh(
        ExportSource(spark, small_export), path, AS_OF, load_time=LOAD_TIME
    )


def test_reload_overwrites_all_tables_with_single_load_time(spark, reloaded):
    freshness_df = get_load_freshness(
        WarehouseFolders(spark, reloaded[0]).mart.read_all()
    )
    populated = (
        tables.DIM_CUSTOMER,
        tables.DIM_ITEM,
        tables.ORDER_LINES,
        tables.ORDER_READINESS,
        tables.ITEM_READINESS,
    )
    expected = {
        name: (1, LOAD_TIME) if name in populated else (0, None)
        for name in tables.MART_TABLES
    }
    assert collect_by_key(
        freshness_df, "table_name", "row_count", "last_load"
    ) == expected | {tables.DIM_DATE: (4018, None)}


def test_mart_is_queryable_by_name_and_cleaned_foreign_keys_match(spark, reloaded):
    query = "SELECT customer_id, days_past_due FROM fact_sales_order_readiness JOIN dim_customer USING (customer_key)"
    assert values(spark.sql(query)) == [("C1", 2)]


def test_failed_checks_are_stored_and_returned_without_aborting_load(spark, reloaded):
    path, result = reloaded
    assert {row[:2] for row in result.failed_checks} == {
        ("Submitted Check", "Sales Invoices"),
        ("material_shortage", "row_count"),
    }
    row_counts = {
        name: df.count()
        for name, df in WarehouseFolders(spark, path).validation.read_all().items()
    }
    check_counts = {"load_checks": 23, "child_id_checks": 6, "readiness_checks": 21}
    assert row_counts == check_counts | {
        "first_invoice_lines": 0,
        "first_stock_movements": 0,
    }


def test_stored_warehouse_uses_own_as_of_date_unless_overridden(spark, reloaded):
    for as_of, days in ((None, 2), (date(2026, 4, 9), 10)):
        assert values(
            open_mart(spark, reloaded[0], as_of).rows(tables.ORDER_READINESS),
            "days_past_due",
        ) == [days]


def test_stored_warehouse_includes_demand_from_unmatched_customers(spark, reloaded):
    assert values(
        supply_demand_gap(spark, reloaded[0]), "item_code", "sales_demand"
    ) == [("I1", 6)]


@pytest.mark.parametrize("name", tables.MART_TABLES)
def test_stored_table_matches_derived_table(
    spark, messy_warehouse, cleaned_messy_export, name
):
    stored_df = (
        open_mart(spark, messy_warehouse)
        .table(name)
        .drop(tables.LOAD_TIME_COL, tables.YEAR_PARTITION_COL)
    )
    assert_same_rows(stored_df, open_mart(spark, cleaned_messy_export).table(name))


def test_id_collisions_from_cleaning_abort_load_before_mart_build(
    spark, export, target
):
    source = ExportSource(
        spark,
        export(customer_master=[customer("C1"), customer("C1" + BYTE_ORDER_MARK)]),
    )
    with pytest.raises(
        StepFailedError, match="stg_customer has 0 null and 1 repeated ids"
    ) as exc_info:
        full_refresh(source, target, AS_OF)
    assert exc_info.value.step == "staging"
    assert WarehouseFolders(spark, target).mart.names() == []


def test_child_id_collisions_from_cleaning_abort_load(spark, export, target):
    lines = {"name": "L"}, {"name": BYTE_ORDER_MARK + "L"}, {"name": None}
    with pytest.raises(
        StepFailedError,
        match="staging failed: stg_purchase_order_item has 1 ids that cleaning made",
    ):
        full_refresh(
            ExportSource(spark, export(buying_document=[purchase_order("P1", *lines)])),
            target,
            AS_OF,
        )


def test_invalid_child_ids_in_source_are_reported_as_failed_check(
    spark, export, target
):
    submitted = purchase_order("P1", {"name": "L"}, {"name": "L"}, {"name": None})
    draft = purchase_order("P2", {"name": BYTE_ORDER_MARK + "L"}, docstatus=0)
    result = full_refresh(
        ExportSource(spark, export(buying_document=[submitted, draft])), target, AS_OF
    )
    assert ("stg_purchase_order_item", "primary", 3, 1, 1, "FAIL") in map(
        tuple, result.failed_checks
    )


def test_missing_source_error_includes_stage_and_table(spark, tmp_path, target):
    with pytest.raises(
        StepFailedError, match="extract failed: stock_ledger_entry failed"
    ):
        full_refresh(ExportSource(spark, str(tmp_path / "nothing")), target, AS_OF)


def test_ignores_duplicate_id_on_unstaged_line(spark, mart, target):
    source = mart(
        sales_invoice=[invoice("V1")],
        sales_invoice_item=[line("L1", "V1"), line("L1", "purged")],
    ).staging
    staging = write_staging(
        source, TableFolder(spark, target), ["stg_sales_invoice_item"]
    )
    assert values(staging.read("stg_sales_invoice_item"), "invoice_id") == ["V1"]


def test_invalid_ids_leave_previous_staging_layer_unchanged(spark, mart, target):
    folder = TableFolder(spark, target)
    table_names = ["stg_customer", "stg_item"]
    write_staging(mart(customer_master=[customer("old")]).staging, folder, table_names)
    with pytest.raises(InvalidIdsError, match="stg_item has 1 null"):
        write_staging(
            mart(customer_master=[customer("new")], item_master=[item(None)]).staging,
            folder,
            table_names,
        )
    assert values(folder.read("stg_customer"), "customer_id") == ["old"]
