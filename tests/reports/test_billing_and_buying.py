"""Tests for billing, credit and purchasing reports against hand-calculated results."""

from datetime import date
from decimal import Decimal

from tallyloom.quality import queries as quality
from tallyloom.sales import queries as sales
from tallyloom.supply import queries as supply
from tests.support.exports import (
    customer,
    ledger_entry,
    invoice,
    item,
    line,
    order,
    purchase_order,
)
from tests.support.spark import collect_by_key, values


def test_order_line_billing_sums_invoices_and_returns_of_either_sign(spark, export):
    billed_qty = {"V1": 6, "V2": 5, "R1": 1, "R2": -2}
    path = export(
        customer_master=[customer()],
        sales_order=[order(delivery_date="2026-02-25")],
        sales_order_item=[line("billed", "O1", qty=10), line("open", "O1", qty=None)],
        sales_invoice=[
            invoice(name, is_return=int(name < "V"), posting_date=f"2026-03-0{name[1]}")
            for name in billed_qty
        ],
        sales_invoice_item=[
            line(name, name, qty=qty, so_detail="billed")
            for name, qty in billed_qty.items()
        ],
    )
    columns = ("ordered_qty", "billed_qty", "returned_qty", "open_qty", "days_late")
    actual = collect_by_key(
        sales.order_line_billing(spark, path), "order_line_id", *columns
    )
    assert actual == {"billed": (10, 11, 3, -1, 4), "open": (0, 0, 0, 0, None)}


def test_reconciles_returns_with_original_invoice_quantities(spark, export):
    returns = {"R1": ("V1", 2), "R2": ("V1", -3), "R3": ("V2", 6), "R4": ("lost", 1)}
    return_fields = {"is_return": 1, "posting_date": "2026-03-04"}
    headers = [
        invoice(name, return_against=original, **return_fields)
        for name, (original, _) in returns.items()
    ]
    lines = [line(name, name, qty=qty) for name, (_, qty) in returns.items()]
    path = export(
        sales_invoice=[invoice("V1"), invoice("V2"), *headers],
        sales_invoice_item=[line("L1", "V1", qty=5), line("L2", "V2", qty=5), *lines],
    )
    columns = (
        "return_count",
        "returned_qty",
        "sold_qty",
        "match_status",
        "days_to_return",
    )
    assert collect_by_key(
        sales.returns_against_invoices(spark, path), "return_against", *columns
    ) == {
        "V1": (2, 5, 5, "OK", 3),
        "V2": (1, 6, 5, "OVER_RETURNED", 3),
        "lost": (1, 1, None, "UNMATCHED", None),
    }


def test_flags_only_exposure_above_nonzero_credit_limit(spark, export):
    limits = {"over": 99, "at": 100, "zero": 0, "unset": None}
    unpaid_invoices = [
        invoice(name, customer=name, status="Unpaid", base_grand_total=70)
        for name in limits
    ]
    path = export(
        customer_master=[
            customer(name, credit_limit=limit)
            for name, limit in (limits | {"idle": 5}).items()
        ],
        sales_invoice=[
            *unpaid_invoices,
            invoice("paid", customer="at", status="Paid", base_grand_total=1),
        ],
        sales_order=[
            order(name, customer=name, status="To Bill", base_grand_total=30)
            for name in limits
        ],
    )
    actual = collect_by_key(
        sales.credit_limit_exposure(spark, path),
        "customer_id",
        "exposure",
        "is_over_limit",
    )
    assert actual == dict.fromkeys(limits, (100, False)) | {
        "over": (100, True),
        "idle": (0, False),
    }


def test_each_unpaid_invoice_is_in_one_ageing_bucket_even_with_null_dates(
    spark, export
):
    dates_by_amount = {
        1: ("2026-03-01", "2026-03-14"),
        2: ("2026-01-01", "2026-02-12"),
        4: ("2026-02-11", None),
        8: (None, "2025-12-14"),
        16: ("2025-01-01", "2025-12-13"),
        32: (None, None),
        64: ("2026-03-15", None),
    }
    invoices = [
        invoice(
            f"V{amount}",
            status="Overdue",
            base_grand_total=amount,
            posting_date=posting_date,
            due_date=due_date,
        )
        for amount, (posting_date, due_date) in dates_by_amount.items()
    ]
    ageing_df = sales.receivables_ageing(spark, export(sales_invoice=invoices))
    assert values(ageing_df) == [("C1", 6, 1, 2, 4, 8, 16, 32, 63)]


def test_reconciles_header_and_line_totals_within_one_cent(spark, export):
    totals = {"close": "10.01", "off": "10.02", "bare": None}
    path = export(
        sales_invoice=[
            invoice("draft", docstatus=0),
            *(invoice(name, base_net_total=totals[name]) for name in totals),
        ],
        sales_invoice_item=[
            line(str(parent), parent, base_net_amount=10)
            for parent in ("close", "off", "draft", "purged", None)
        ],
    )
    actual = collect_by_key(
        quality.header_line_reconciliation(spark, path),
        "document_id",
        "problem",
        "line_total",
    )
    orphans = dict.fromkeys(["purged", None], ("NO_HEADER", 10))
    assert actual == {"off": ("TOTAL_DIFFERS", 10), "bare": ("NO_LINES", 0)} | orphans


def test_reconciles_deliveries_with_invoices_net_of_returns(spark, export):
    movements = [("even", -5), ("even", 2), ("short", -5), ("unbilled", -1)]
    billed_lines = [
        ("even", "V1", 5),
        ("even", "R1", -1),
        ("even", "R1", 1),
        ("short", "V1", 4),
        ("unsent", "V1", 2),
    ]
    entries = [
        ledger_entry(
            f"{note}{qty}",
            voucher_type="Delivery Note",
            voucher_no=note,
            actual_qty=qty,
        )
        for note, qty in movements
    ]
    path = export(
        stock_ledger_entry=entries,
        sales_invoice=[invoice("V1"), invoice("R1", is_return=1)],
        sales_invoice_item=[
            line(f"{note}{qty}", parent, delivery_note=note, qty=qty)
            for note, parent, qty in billed_lines
        ],
    )
    result_df = quality.delivery_billing_reconciliation(spark, path)
    expected = {
        "short": (5, 4, "QTY_DIFFERS"),
        "unbilled": (1, 0, "NOT_BILLED"),
        "unsent": (0, 2, "NOT_DELIVERED"),
    }
    assert (
        collect_by_key(
            result_df, "delivery_note", "delivered_qty", "billed_qty", "problem"
        )
        == expected
    )


def test_counts_line_once_per_item_attribute_assignment(spark, export):
    attributes = [
        ("COLOUR", "SOOT"),
        ("COLOUR", "SOOT"),
        ("SIZE", "M"),
        ("FIT", "SLIM"),
    ]
    path = export(
        item_master=[item()],
        item_variant_attribute=[
            {"parent": "I1", "attribute": name, "attribute_value": value}
            for name, value in attributes
        ],
        sales_invoice=[invoice("V1"), invoice("R1", is_return=1)],
        sales_invoice_item=[
            line("L1", "V1", qty=3, base_net_amount=30),
            line("L2", "R1", base_net_amount=10),
        ],
    )
    expected = [("COLOUR", "SOOT", 6, 60, 8, 40), ("SIZE", "M", 3, 30, 4, 20)]
    assert sorted(values(sales.sales_by_attribute(spark, path))) == expected


def test_orders_are_past_due_from_day_after_delivery_date(spark, export):
    delivery_dates = ["2026-03-13", "2026-03-12", "2026-03-04", "2026-03-14", None]
    path = export(
        customer_master=[customer()],
        sales_order=[order(str(day), delivery_date=day) for day in delivery_dates],
        sales_order_item=[line(str(day), str(day)) for day in delivery_dates],
    )
    assert values(sales.past_due_summary(spark, path)) == [
        ("Orders Past Due", 3, 13, Decimal("4.3"), 10)
    ]


def test_classifies_purchase_lines_as_overdue_or_by_receipt_status(spark, export):
    def make_lines(*received_quantities, **columns):
        return [
            {"qty": 10, "received_qty": qty, **columns} for qty in received_quantities
        ]

    overdue = purchase_order(
        "P1",
        *make_lines(None, 10),
        *make_lines(4, schedule_date="2026-03-13"),
        schedule_date="2026-03-10",
    )
    path = export(
        buying_document=[
            overdue,
            purchase_order("P2", *make_lines(0, 0, 3, 5, 12), {"received_qty": 1}),
        ]
    )
    assert values(supply.purchase_summary(spark, path)) == [
        (2, 1, 16, Decimal("2.5"), 4, 2, 2, 2, Decimal("33.3"))
    ]


def test_open_material_requests_include_only_unordered_quantities(spark, export):
    def make_request(name, schedule_date, *quantities):
        lines = (
            {"item_code": "I1", "qty": qty, "ordered_qty": ordered_qty}
            for qty, ordered_qty in quantities
        )
        return purchase_order(
            name, *lines, doctype="Material Request", schedule_date=schedule_date
        )

    requests = [
        make_request("M1", None, (5, None), (5, 3)),
        make_request("M2", "2026-04-02", (1, 0), (None, None)),
    ]
    path = export(
        buying_document=[*requests, make_request("over-ordered", "2026-01-01", (2, 9))]
    )
    assert values(supply.open_material_requests(spark, path)) == [
        ("I1", None, None, 8, 2, date(2026, 4, 2))
    ]
