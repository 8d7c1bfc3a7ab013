from datetime import date

import pytest

from tallyloom.catalog import get_all_queries
from tallyloom.supply import queries as supply
from tests.support.exports import purchase_order
from tests.support.spark import values


@pytest.mark.parametrize(
    ("name", "urgency"),
    [
        ("negative_stock", ["current_qty"]),
        ("shortage_by_warehouse", ["-shortage_count"]),
        ("sales_items_out_of_stock", ["-warehouses_short"]),
        ("overdue_orders", ["-days_past_due"]),
        ("orders_due_this_week", ["expected_delivery_date"]),
        ("orders_overdue_or_due_soon", ["expected_delivery_date"]),
        ("fulfillment_by_territory", ["-overdue_pct"]),
        ("incomplete_items", ["sales_readiness_score", "stock_readiness_score"]),
        ("item_master_worklist", ["sales_readiness_score", "stock_readiness_score"]),
        ("overdue_work_orders", ["-days_overdue"]),
        (
            "work_orders_missing_job_cards",
            ["coalesce(planned_end_date, DATE '9999-12-31')"],
        ),
        (
            "work_orders_needing_attention",
            ["coalesce(planned_end_date, DATE '9999-12-31')"],
        ),
        ("overdue_receipts", ["-days_pending"]),
        ("long_pending_receipts", ["-days_pending"]),
        ("top_customers", ["place"]),
        ("revenue_by_item_group", ["-net_revenue"]),
    ],
)
def test_worklists_are_sorted_by_priority(spark, large_export, name, urgency):
    sort_keys = values(
        get_all_queries()[name](spark, large_export).selectExpr(*urgency)
    )
    assert len(set(sort_keys)) > 1
    assert sort_keys == sorted(sort_keys)


def test_long_pending_receipts_accepts_custom_as_of_date_and_threshold(spark, export):
    orders = [
        purchase_order(day, {"qty": 1}, schedule_date=f"2026-03-{day}")
        for day in ("06", "07", "20")
    ]
    path = export(buying_document=orders)
    assert values(supply.long_pending_receipts(spark, path), "po_id") == ["06"]
    assert values(
        supply.long_pending_receipts(spark, path, date(2026, 3, 22), days=1), "po_id"
    ) == ["06", "07", "20"]
