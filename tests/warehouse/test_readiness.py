"""Tests for the readiness snapshots, as of 14 March 2026 unless a test specifies another date."""

from datetime import date
from decimal import Decimal

import pytest

from tallyloom.warehouse import tables
from tallyloom.warehouse.storage import open_mart
from tests.support.exports import (
    customer,
    ledger_entry,
    item,
    line,
    order,
    purchase_order,
    work_order,
)
from tests.support.spark import collect_by_key, values

SAME_DAY_ENTRIES = [
    ledger_entry("E9", posting_time="08:00:00", qty_after_transaction=9),
    ledger_entry("E10", posting_time="17:00:00", qty_after_transaction=10),
]


@pytest.mark.parametrize(
    ("entries", "expected"),
    [
        (SAME_DAY_ENTRIES, (9, False, "Available")),
        (
            [
                *SAME_DAY_ENTRIES,
                ledger_entry("E1", posting_date=None, qty_after_transaction=-1),
            ],
            (-1, True, "Negative"),
        ),
        (
            [*SAME_DAY_ENTRIES, ledger_entry("E2", posting_date="2026-03-02")],
            (None, True, "Zero Stock"),
        ),
    ],
    ids=[
        "ids break ties as text",
        "an undated entry is the latest",
        "a null balance counts as none",
    ],
)
def test_balance_uses_latest_ledger_entry(mart, entries, expected):
    shortages_df = mart(item_master=[item()], stock_ledger_entry=entries).rows(
        tables.SHORTAGES
    )
    assert values(shortages_df, "current_qty", "is_shortfall", "stock_status") == [
        expected
    ]


def test_shortages_require_stock_items_but_allow_unknown_warehouses(mart):
    entries = [
        ledger_entry(code, item_code=code) for code in ("I1", "service", "gone")
    ] + [ledger_entry("nowhere", warehouse=None)]
    stock_mart = mart(
        item_master=[item(), item("service", is_stock_item=0)],
        stock_ledger_entry=entries,
    )
    assert values(
        stock_mart.table(tables.SHORTAGES), "item_code", "item_key", "warehouse_key"
    ) == [("I1", 1, -1)]


def build_order_tables(orders):
    lines = [line(f"line of {row['name']}", row["name"]) for row in orders]
    return {
        "customer_master": [customer()],
        "sales_order": [*orders, order("no lines")],
        "sales_order_item": lines,
    }


def test_order_fulfillment_status_at_due_date_boundaries(mart):
    orders = [
        order(day, delivery_date=f"2026-03-{day}")
        for day in ("13", "14", "15", "21", "22")
    ]
    orders += [
        order("undated"),
        order("closed", status="Closed", delivery_date="2026-03-09"),
    ]
    orders += [order("draft", status="Draft"), order("blank", status=None)]
    fact_df = mart(**build_order_tables(orders)).rows(tables.ORDER_READINESS)
    assert collect_by_key(
        fact_df,
        "order_id",
        "fulfillment_status",
        "is_overdue",
        "days_past_due",
        "days_until_due",
    ) == {
        "13": ("Overdue", True, 1, 0),
        "14": ("Due Today", False, 0, 0),
        "15": ("Due This Week", False, 0, 1),
        "21": ("Due This Week", False, 0, 7),
        "22": ("Pending", False, 0, 8),
        "undated": ("Due Today", False, 0, 0),
        "closed": ("Closed", True, 5, 0),
    }


def test_snapshot_as_of_date_is_configurable(spark, export):
    path = export(**build_order_tables([order(delivery_date="2026-03-20")]))
    assert values(
        open_mart(spark, path, date(2026, 4, 1)).rows(tables.ORDER_READINESS),
        "days_past_due",
    ) == [12]


def test_item_readiness_scores_and_statuses(mart):
    bom = {"docstatus": 1, "is_active": "1", "is_default": "Yes"}
    stock_fields = {"stock_uom": "Nos", "weight_per_unit": 2}
    items = [
        item(
            "empty brand",
            is_stock_item=0,
            is_sales_item=1,
            item_group="Shirts",
            brand="",
            stock_uom="Nos",
        ),
        item("no brand", is_stock_item=0, is_sales_item=1, item_group="Shirts"),
        item(
            "spare bom",
            **stock_fields,
            boms=[bom | {"is_default": "No"}, bom | {"docstatus": 0}],
        ),
        item(
            "ready",
            **stock_fields,
            is_purchase_item=1,
            purchase_uom="Box",
            boms=[bom, bom],
        ),
        item("no role", is_stock_item=None),
    ]
    score_columns = (
        f"{role}_readiness_score" for role in ("sales", "stock", "purchase")
    )
    fact_df = mart(item_master=items).rows(tables.ITEM_READINESS)
    assert collect_by_key(
        fact_df, "item_code", *score_columns, "bom_status", "readiness_status"
    ) == {
        "empty brand": (50, 0, 0, "N/A", "COMPLETE"),
        "no brand": (25, 0, 0, "N/A", "INCOMPLETE"),
        "spare bom": (0, Decimal("66.7"), 0, "No BOM", "INCOMPLETE"),
        "ready": (0, 100, 100, "Has BOM", "COMPLETE"),
        "no role": (0, 0, 0, "N/A", "COMPLETE"),
    }


def test_work_order_progress_and_readiness_flags(mart):
    started = {"actual_start_date": "2026-03-01"}
    overdue = {"planned_end_date": "2026-03-13"}
    orders = [
        work_order(
            "no cards",
            **started,
            qty=500,
            produced_qty=250,
            planned_end_date="2026-03-15",
        ),
        work_order(
            "on course", **started, qty=16, produced_qty=1, job_cards=[{"docstatus": 0}]
        ),
        work_order(
            "stopped late",
            **started,
            **overdue,
            status="Stopped",
            qty=0,
            produced_qty=1,
        ),
        work_order("stopped", status="Stopped"),
        work_order("overmade", **overdue, status="Completed", qty=3, produced_qty=4),
        work_order("no status", **overdue, status=None),
    ]
    fact_df = mart(work_order=orders).rows(tables.WORK_ORDER_READINESS)
    assert collect_by_key(
        fact_df,
        "work_order_id",
        "completion_pct",
        "production_status",
        "days_overdue",
        "readiness_flag",
    ) == {
        "no cards": (50, "In Progress", 0, "MISSING_JOB_CARDS"),
        "on course": (Decimal("6.3"), "In Progress", 0, "IN_PROGRESS"),
        "stopped late": (None, "Other", 1, "OVERDUE"),
        "stopped": (None, "Not Started", 0, "STOPPED"),
        "overmade": (Decimal("133.3"), "Completed", 0, "COMPLETED"),
        "no status": (None, "Not Started", 0, "IN_PROGRESS"),
    }


def test_purchase_line_receipt_and_fulfillment_statuses(mart):
    def make_purchase_order(
        name, qty, received_qty, line_due=None, header_due=None, **header_fields
    ):
        line_item = {
            "qty": qty,
            "received_qty": received_qty,
            "schedule_date": line_due,
        }
        return purchase_order(
            name, line_item, schedule_date=header_due, **header_fields
        )

    orders = [
        make_purchase_order("late", 1000, 600, header_due="2026-03-10"),
        make_purchase_order(
            "own date", 10, 4, line_due="2026-03-16", header_due="2026-03-10"
        ),
        make_purchase_order("nothing", 0, 0),
        make_purchase_order("too much", 10, 12, line_due="2026-03-10"),
        make_purchase_order("no quantity", None, 3),
        make_purchase_order("undated", 5, None),
        make_purchase_order("closed", 5, 0, status="Closed"),
    ]
    columns = (
        "pending_qty",
        "receipt_status",
        "fulfillment_status",
        "days_pending",
        "days_until_due",
    )
    assert collect_by_key(
        mart(buying_document=orders).rows(tables.PURCHASE_READINESS), "po_id", *columns
    ) == {
        "late": (400, "Partially Received", "OVERDUE", 4, 0),
        "own date": (6, "Partially Received", "PARTIALLY_RECEIVED", 0, 2),
        "nothing": (0, "Not Received", "RECEIVED", 0, 0),
        "too much": (-2, "Fully Received", "RECEIVED", 0, 0),
        "no quantity": (-3, "Unknown", "UNKNOWN", 0, 0),
        "undated": (5, "Not Received", "PENDING_RECEIPT", 0, None),
    }
