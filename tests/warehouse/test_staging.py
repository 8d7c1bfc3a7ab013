from datetime import date

import pytest

from tallyloom.sources.export import ExportSource
from tallyloom.warehouse.rules import staging_rules
from tallyloom.warehouse.staging import ExportStaging, Staging
from tests.support.compare import assert_same_rows
from tests.support.exports import (
    customer,
    ledger_entry,
    invoice,
    item,
    line,
    order,
    purchase_order,
    warehouse,
    work_order,
)
from tests.support.spark import collect_by_key, values


def test_only_submitted_invoices_and_their_lines_are_staged(mart):
    staging = mart(
        sales_invoice=[
            invoice(f"V{docstatus}", docstatus=docstatus)
            for docstatus in (0, 1, 2, None)
        ],
        sales_invoice_item=[
            line(f"on {parent}", parent)
            for parent in ("V0", "V1", "V2", "purged", None)
        ],
    ).staging
    assert values(staging.read("stg_sales_invoice"), "invoice_id") == ["V1"]
    assert values(staging.read("stg_sales_invoice_item"), "item_id") == ["on V1"]


def test_amounts_are_staged_in_company_currency(mart):
    staging = mart(
        sales_invoice=[
            invoice(
                base_net_total=80,
                base_total_taxes_and_charges=8,
                base_grand_total=88,
                total_qty=2,
            )
        ],
        sales_invoice_item=[
            line(
                "L1", "V1", amount=2, net_amount=1, base_amount=160, base_net_amount=80
            )
        ],
    ).staging
    total_columns = ("net_total", "total_taxes", "grand_total", "qty")
    assert values(staging.read("stg_sales_invoice"), *total_columns) == [(80, 8, 88, 2)]
    assert values(staging.read("stg_sales_invoice_item"), "amount", "net_amount") == [
        (160, 80)
    ]


def test_invoice_return_flag_defaults_to_false(mart):
    staging = mart(
        sales_invoice=[invoice(str(flag), is_return=flag) for flag in (0, 1, None)]
    ).staging
    assert collect_by_key(
        staging.read("stg_sales_invoice"), "invoice_id", "is_return"
    ) == {"0": False, "1": True, "None": False}


def test_orders_require_active_external_customer_but_invoices_do_not(mart):
    customers = [
        customer("unmarked", is_internal_customer=None),
        customer("internal", is_internal_customer=1),
        customer("disabled", disabled=1),
        customer("undecided", disabled=None),
    ]
    names = [*(row["name"] for row in customers), "unknown"]
    staging = mart(
        customer_master=customers,
        sales_order=[order(name, customer=name) for name in names],
        sales_invoice=[invoice(name, customer=name) for name in names],
    ).staging
    assert values(staging.read("stg_customer"), "customer_id") == ["unmarked"]
    assert values(staging.read("stg_sales_order"), "order_id") == ["unmarked"]
    assert staging.read("stg_sales_invoice").count() == len(names)


def test_null_transaction_date_falls_back_to_order_date(mart):
    orders = [
        order("new", order_date="2020-02-02"),
        order("old", transaction_date=None, order_date="2020-02-02"),
    ]
    staged_df = mart(customer_master=[customer()], sales_order=orders).staging.read(
        "stg_sales_order"
    )
    expected = {"new": (date(2026, 3, 1),) * 2, "old": (date(2020, 2, 2),) * 2}
    assert (
        collect_by_key(staged_df, "order_id", "transaction_date", "posting_date")
        == expected
    )


def test_item_flags_preserve_nulls_and_variant_of_defaults_to_empty(mart):
    staged_df = mart(item_master=[item(is_sales_item=0)]).staging.read("stg_item")
    assert values(staged_df, "is_stock", "is_sales", "is_purchase", "variant_of") == [
        (True, False, None, "")
    ]


def test_staging_excludes_group_warehouses_but_keeps_disabled_leaf_warehouses(mart):
    rows = [
        warehouse("closed", disabled=1),
        warehouse("region", is_group=1),
        warehouse("unsure", is_group=None),
    ]
    assert values(
        mart(warehouse_master=rows).staging.read("stg_warehouse"), "warehouse_id"
    ) == ["closed"]


@pytest.mark.parametrize(
    ("marks", "kept"), [(["Yes"], ["No", "0", "1"]), (["Yes", "1"], ["No", "0"])]
)
def test_ledger_cancellation_flags_are_configurable(spark, export, marks, kept):
    path = export(
        stock_ledger_entry=[
            ledger_entry(str(flag), is_cancelled=flag)
            for flag in ("Yes", None, "No", "0", "1")
        ]
    )
    assert (
        values(
            Staging(ExportSource(spark, path), staging_rules(marks)).read(
                "stg_stock_ledger"
            ),
            "entry_id",
        )
        == kept
    )


def test_bom_flags_are_converted_to_booleans(mart):
    flags = [("Yes", "No"), ("1", "true"), ("true", None), ("0", "1"), (None, "1")]
    boms = [
        {"name": active, "docstatus": 1, "is_active": active, "is_default": default}
        for active, default in flags
    ]
    staged_df = mart(item_master=[item(boms=boms)]).staging.read("stg_bom")
    expected = {
        "Yes": ("I1", True, False),
        "1": ("I1", True, True),
        "true": ("I1", True, None),
    }
    assert (
        collect_by_key(staged_df, "bom_id", "item_id", "is_active", "is_default")
        == expected
    )


def test_cancelled_work_order_keeps_job_cards_but_drops_materials(mart):
    job_cards = [
        {"name": f"J{docstatus}", "docstatus": docstatus} for docstatus in (0, 1, 2)
    ]
    staging = mart(
        work_order=[
            work_order(
                "M1", docstatus=2, job_cards=job_cards, materials=[{"name": "thread"}]
            )
        ]
    ).staging
    assert values(staging.read("stg_job_card"), "job_card_id", "work_order_id") == [
        ("J0", "M1"),
        ("J1", "M1"),
    ]
    assert staging.read("stg_work_order_item").isEmpty()


def test_purchase_lines_include_parent_id_and_line_number(mart):
    documents = [
        purchase_order("B1", {"name": "b"}, {"name": "a"}),
        purchase_order("B2", line_items=None),
        purchase_order("R1", {"name": "c"}, doctype="Material Request"),
    ]
    staging = mart(buying_document=documents).staging
    lines_df = staging.read("stg_purchase_order_item")
    assert values(lines_df, "po_id", "line_no", "po_item_id") == [
        ("B1", 1, "b"),
        ("B1", 2, "a"),
    ]
    assert values(
        staging.read("stg_material_request_item"), "material_request_id", "mr_item_id"
    ) == [("R1", "c")]


def test_nested_array_staging_matches_flat_table_staging(spark, messy_export):
    source = ExportSource(spark, messy_export)
    nested = ExportStaging(source)
    flat = Staging(source)
    for name in (
        "stg_work_order_item",
        "stg_purchase_order_item",
        "stg_material_request_item",
    ):
        assert_same_rows(nested.read(name), flat.read(name))
    assert_same_rows(nested.work_orders_with_counts(), flat.work_orders_with_counts())
    assert_same_rows(nested.items_with_bom_flag(), flat.items_with_bom_flag())
