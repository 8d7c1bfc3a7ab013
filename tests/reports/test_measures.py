"""Tests for all measures against hand-calculated results, covering nulls, ties, zeros and returns of either sign."""

import pytest

from tallyloom.dashboards.measures import MEASURES
from tallyloom.dashboards.queries import sales_overview
from tallyloom.dashboards.slicing import rollup_measures, slice_measures
from tallyloom.warehouse.storage import open_mart
from tests.support.exports import (
    customer,
    ledger_entry,
    invoice,
    line,
    order,
    write_export,
)
from tests.support.spark import collect_by_key, values

# By company: "A" has ordinary rows, and "B" only nulls and zeros.
EXPECTED = {
    "revenue_sales": (180, None),
    "revenue_returns": (-20, None),
    "revenue_net": (160, None),
    "qty_sold": (9, 0),
    "invoiced_qty": (10, 0),
    "invoice_count": (4, 1),
    "customer_count": (2, 1),
    "average_order_value": (45, None),
    "revenue_per_invoice": (40, None),
    "revenue_per_customer": (80, None),
    "average_line_value": (32, None),
    "return_rate_pct": (10, None),
    "order_value": (100, None),
    "order_qty": (12, 0),
    "order_count": (2, 1),
    "items_per_order": (1.5, 1),
    "average_unit_price": (16.5, None),
    "current_stock": (7, 0),
    "stock_value": (90, None),
    "inbound_qty": (22, None),
    "outbound_qty": (-15, None),
    "stock_value_change": (60, None),
    "stock_turnover": (-1.5, None),
}


@pytest.fixture(scope="module")
def books(tmp_path_factory):
    def make_lines(*rows):
        return [
            line(f"L{n}", parent, qty=qty, base_net_amount=amount)
            for n, (parent, qty, amount) in enumerate(rows)
        ]

    def make_movement(name, day, qty, balance, value, value_change):
        stock_fields = {
            "qty_after_transaction": balance,
            "stock_value": value,
            "stock_value_difference": value_change,
        }
        return ledger_entry(
            name,
            company=name[0],
            posting_date=f"2026-03-0{day}",
            actual_qty=qty,
            **stock_fields,
        )

    return write_export(
        tmp_path_factory.mktemp("books"),
        customer_master=[customer()],
        sales_invoice=[
            invoice("V1", company="A"),
            invoice("V2", company="A", customer="stranger", posting_date="2025-03-01"),
            invoice("R1", company="A", is_return=1),
            invoice("R2", company="A", is_return=1, customer="another stranger"),
            invoice("draft", company="A", docstatus=0),
            invoice("V3", company="B"),
        ],
        sales_invoice_item=make_lines(
            *[("V1", 4, 100), ("V1", 2, 20), ("V1", None, None), ("V2", 3, 60)],
            *[("R1", 2, 30), ("R2", -1, -10), ("draft", 99, 99), ("V3", 0, None)],
        ),
        sales_order=[
            order("O1", company="A"),
            order("O2", company="A"),
            order("O3", company="B"),
        ],
        sales_order_item=make_lines(
            ("O1", 2, 60), ("O1", 10, 30), ("O2", 0, 10), ("O3", 0, None)
        ),
        stock_ledger_entry=[
            make_movement("A1", 1, 20, 20, 200, 200),
            make_movement("A2", 2, -15, 7, 30, -150),
            make_movement("A3", 2, 2, 3, 90, 10),
            make_movement("A4", 2, None, None, None, None),
            make_movement("B1", 1, 0, 0, None, None),
        ],
    )


def test_all_measures_match_expected_values(spark, books):
    row_a, row_b = (
        slice_measures(open_mart(spark, books), list(MEASURES), ["company"])
        .orderBy("company")
        .collect()
    )
    assert {name: (row_a[name], row_b[name]) for name in MEASURES} == EXPECTED


def test_unknown_customers_count_as_one_in_rollup_total(spark, books):
    rollup_df = rollup_measures(
        open_mart(spark, books), ["customer_count"], ["customer"]
    )
    assert sorted(values(rollup_df, "depth", "customer_count")) == [
        (0, 2),
        (1, 1),
        (1, 1),
        (1, 1),
    ]


def test_sales_overview_compares_with_same_period_last_year(spark, books):
    kpis = collect_by_key(
        sales_overview(spark, books).filter("company = 'A'"),
        "measure",
        "value",
        "prior_value",
        "change_pct",
    )
    assert kpis == {
        "revenue_net": (100, 60, pytest.approx(66.667, abs=0.001)),
        "qty_sold": (6, 3, 100),
        "return_rate_pct": (pytest.approx(100 / 7), 0, None),
        "order_count": (2, None, None),
    }
