"""Test the more complex reports on datasets small enough to verify by hand."""

from datetime import date

from tallyloom.inventory import queries as inventory
from tallyloom.quality import queries as quality
from tallyloom.sales import queries as sales
from tallyloom.supply import queries as supply
from tests.support.exports import (
    customer,
    ledger_entry,
    invoice,
    item,
    line,
    work_order,
)
from tests.support.spark import collect_by_key, values


def test_top_customers_aggregates_by_name_and_group(spark, export):
    revenue_by_customer = {"C1": 30, "C2": 30, "C3": 50, "C4": 1}
    path = export(
        customer_master=[
            customer("C1"),
            customer("C2", customer_name="C1"),
            customer("C3"),
            customer("C4"),
        ],
        sales_invoice=[invoice(name, customer=name) for name in revenue_by_customer],
        sales_invoice_item=[
            line(name, name, base_net_amount=amount)
            for name, amount in revenue_by_customer.items()
        ],
    )
    ranking_df = sales.top_customers(spark, path, n=2)
    assert values(ranking_df, "place", "customer_name", "revenue") == [
        (1, "C1", 60),
        (2, "C3", 50),
    ]


def test_revenue_trend_zero_fills_months_without_invoices(spark, export):
    path = export(
        sales_invoice=[
            invoice("V1", posting_date="2025-12-31"),
            invoice("V2", posting_date="2026-02-01"),
        ],
        sales_invoice_item=[
            line("L1", "V1", base_net_amount=40),
            line("L2", "V2", base_net_amount=10),
        ],
    )
    trend = values(
        sales.monthly_revenue_trend(spark, path),
        "month",
        "net_revenue",
        "prior_net_revenue",
        "change_pct",
    )
    assert trend == [(12, 40, None, None), (1, 0, 40, -100), (2, 10, 0, None)]


def test_line_cost_uses_latest_valuation_as_of_posting_date(spark, export):
    rates = [
        ("E1", "05", 3),
        ("E10", "10", 4),
        ("E9", "10", 5),
        ("E99", "10", None),
        ("E5", "11", 6),
    ]
    entries = [
        ledger_entry(name, posting_date=f"2026-03-{day}", valuation_rate=rate)
        for name, day, rate in rates
    ]
    path = export(
        stock_ledger_entry=entries,
        sales_invoice=[
            invoice(day, customer=day, posting_date=f"2026-03-{day}")
            for day in ("04", "09", "10")
        ],
        sales_invoice_item=[
            line(day, day, qty=2, base_net_amount=20) for day in ("04", "09", "10")
        ],
    )
    margins = collect_by_key(
        sales.customer_margin(spark, path),
        "customer",
        "uncosted_lines",
        "cost",
        "margin",
    )
    assert margins == {"04": (1, 0, 0), "09": (0, 6, 14), "10": (0, 10, 10)}


def test_stock_ageing_uses_fifo(spark, export):
    movements = {
        "2024-01-01": 50,
        "2025-06-01": 10,
        "2026-02-11": 7,
        "2026-02-12": 5,
        "2026-03-01": -54,
        "2026-03-15": 99,
    }
    path = export(
        stock_ledger_entry=[
            ledger_entry(day, posting_date=day, actual_qty=qty)
            for day, qty in movements.items()
        ]
    )
    assert values(inventory.stock_ageing(spark, path)) == [
        ("I1", "W1", 18, 5, 7, 6, 0, date(2025, 6, 1))
    ]


def test_closing_stock_carries_forward_through_months_without_movements(spark, export):
    entries = [
        ledger_entry("E1", posting_date="2019-05-05", qty_after_transaction=4),
        ledger_entry("E2", posting_date="2026-01-31", qty_after_transaction=None),
        ledger_entry(
            "E3", posting_date="2026-01-02", qty_after_transaction=9, item_code="I2"
        ),
        ledger_entry("E4", posting_date="2026-03-01", qty_after_transaction=100),
    ]
    closing_df = inventory.month_end_stock(
        spark, export(stock_ledger_entry=entries), since=date(2025, 12, 1)
    )
    expected = {
        date(2025, 12, 31): (1, 4),
        date(2026, 1, 31): (2, 9),
        date(2026, 2, 28): (2, 9),
    }
    assert (
        collect_by_key(closing_df, "month_end", "positions", "closing_qty") == expected
    )


def test_month_end_stock_excludes_month_until_its_last_day(spark, export):
    path = export(
        stock_ledger_entry=[
            ledger_entry("E1", posting_date="2026-01-05", qty_after_transaction=4)
        ]
    )

    def get_month_ends(since, as_of):
        return values(inventory.month_end_stock(spark, path, since, as_of), "month_end")

    assert get_month_ends(date(2026, 2, 1), date(2026, 2, 28)) == [date(2026, 2, 28)]
    assert get_month_ends(date(2026, 2, 1), date(2026, 2, 27)) == []


def test_balance_mismatch_does_not_cascade_to_later_entries(spark, export):
    ledger = [("E1", 5, 5), ("E2", 2, 8), ("E3", -1, 7)]
    entries = [
        ledger_entry(name, actual_qty=qty, qty_after_transaction=balance)
        for name, qty, balance in ledger
    ]
    audit_df = inventory.ledger_balance_audit(spark, export(stock_ledger_entry=entries))
    assert values(
        audit_df, "entry_id", "recorded_qty", "expected_qty", "running_qty"
    ) == [("E2", 8, 7, 7)]


def test_only_vouchers_with_inputs_and_outputs_link_batches(spark, export):
    vouchers = {
        "weaving": [("yarn", -1), ("cloth", 1)],
        "sewing": [
            ("cloth", -1),
            ("buttons", -1),
            ("shirts", 1),
            ("moved", -3),
            ("moved", 3),
        ],
        "scrapping": [("shirts", -1), ("socks", -1)],
    }
    entries = [
        ledger_entry(
            f"{voucher} {index}",
            voucher_type="Stock Entry",
            voucher_no=voucher,
            batch_no=batch,
            actual_qty=qty,
        )
        for voucher, movements in vouchers.items()
        for index, (batch, qty) in enumerate(movements)
    ]
    groups_df = inventory.batch_recall_groups(spark, export(stock_ledger_entry=entries))
    connected = dict.fromkeys(["yarn", "cloth", "buttons", "shirts"], ("buttons", 4))
    isolated = {"moved": ("moved", 1), "socks": ("socks", 1)}
    assert (
        collect_by_key(groups_df, "batch_no", "group_id", "group_size")
        == connected | isolated
    )


def test_long_batch_chain_forms_single_recall_group(spark, export):
    entries = [
        ledger_entry(
            f"E{step}/{qty}",
            voucher_type="Stock Entry",
            voucher_no=f"S{step}",
            batch_no=f"B{batch}",
            actual_qty=qty,
        )
        for step in range(500)
        for batch, qty in ((step, -1), (step + 1, 1))
    ]
    groups_df = inventory.batch_recall_groups(spark, export(stock_ledger_entry=entries))
    assert values(groups_df, "group_id", "group_size") == [("B0", 501)] * 501


def test_allocates_stock_to_earliest_work_orders_first(spark, export):
    def create_work_order(name, start_date):
        return work_order(
            name,
            planned_start_date=start_date,
            materials=[{"item_code": "I1", "required_qty": 3}] * 2,
        )

    balances = [
        ledger_entry("E1", qty_after_transaction=12),
        ledger_entry("E2", warehouse="W2", qty_after_transaction=-2),
    ]
    path = export(
        stock_ledger_entry=balances,
        work_order=[
            create_work_order("A", None),
            create_work_order("B", "2026-03-20"),
            create_work_order("C", "2026-03-10"),
        ],
    )
    allocations = collect_by_key(
        supply.work_order_material_cover(spark, path),
        "work_order_id",
        "allocated_qty",
        "short_qty",
    )
    assert allocations == {"C": (6, 0), "B": (4, 2), "A": (0, 6)}


def test_item_crossing_abc_threshold_gets_higher_class(spark, export):
    revenues = {
        "coat": 70,
        "shirt": 20,
        "belt": 5,
        "sock": 5,
        "gift": 0,
        "sample": None,
        "rebate": -9,
    }
    lines = [
        line(code, "V1", item_code=code, base_net_amount=amount)
        for code, amount in revenues.items()
    ]
    classes_df = sales.item_abc_classes(
        spark, export(sales_invoice=[invoice()], sales_invoice_item=lines)
    )
    expected = {
        "coat": (70, "A"),
        "shirt": (90, "A"),
        "belt": (95, "B"),
        "sock": (100, "C"),
    }
    expected |= dict.fromkeys(["gift", "sample", "rebate"], (100, "C"))
    assert (
        collect_by_key(classes_df, "item_code", "cumulative_pct", "abc_class")
        == expected
    )


def test_identical_movements_are_duplicates_only_when_balances_match(spark, export):
    balances = {"E1": 5, "E2": 10, "E3": 5, "E4": 5}
    entries = [
        ledger_entry(name, actual_qty=5, qty_after_transaction=balance)
        for name, balance in balances.items()
    ]
    duplicates_df = quality.duplicate_ledger_entries(
        spark, export(stock_ledger_entry=entries)
    )
    assert collect_by_key(duplicates_df, "entry_id", "duplicate_of") == {
        "E3": "E1",
        "E4": "E1",
    }


def test_suggests_correction_only_for_unambiguous_match(spark, export):
    # The misspelt codes are intentional, synthetic test data.
    codes = ["SHIRT", "shirt\N{NO-BREAK SPACE}", "Sock", "retired", "retired"]
    entries = [
        ledger_entry(f"E{index}", item_code=code, warehouse=None)
        for index, code in enumerate(codes)
    ]
    path = export(
        item_master=[item("SHIRT"), item("SOCK"), item("sock")],
        stock_ledger_entry=entries,
    )
    unknown_refs = collect_by_key(
        quality.unknown_references(spark, path), "reference", "row_count", "suggestion"
    )
    assert unknown_refs == {
        codes[1]: (1, "SHIRT"),
        "Sock": (1, None),
        "retired": (2, None),
    }
