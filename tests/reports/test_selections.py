"""Tests for stock positions and rankings, with and without filters, against hand-calculated results."""

from datetime import date

import pytest

from tallyloom.dashboards.queries import transaction_detail
from tallyloom.dashboards.slicing import Selection
from tallyloom.functions.dates import Period
from tallyloom.inventory import queries as inventory
from tallyloom.sales import queries as sales
from tests.support.exports import (
    customer,
    ledger_entry,
    invoice,
    item,
    line,
    order,
    warehouse,
    write_export,
)
from tests.support.spark import collect_by_key, values

FEBRUARY = Period(date(2026, 2, 1), date(2026, 2, 28))


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    sales_rows = [
        ("C1", "01", "coat", 50),
        ("C1", "02", "sock", 5),
        ("C2", "02", "coat", 30),
        ("C2", "03", "sock", 1),
    ]
    ledger_rows = [
        ("E1", "2026-01-10", "coat", "W1", 9, 900),
        ("E10", "2026-03-02", "coat", "W1", 5, 500),
        ("E9", "2026-03-02", "coat", "W1", 4, 400),
        ("E2", "2026-02-01", "sock", "W2", None, 7),
        ("E3", "2026-03-02", "sock", "nowhere", 1, 1),
        ("mistyped", "2050-01-01", "coat", "W1", 99, 99),
    ]
    ledger_cols = (
        "posting_date",
        "item_code",
        "warehouse",
        "qty_after_transaction",
        "stock_value",
    )
    return write_export(
        tmp_path_factory.mktemp("shop"),
        customer_master=[
            customer("C1", territory="North"),
            customer("C2", territory="South"),
        ],
        item_master=[
            item("coat", item_group="Coats", brand="Own"),
            item("sock", item_group="Socks"),
        ],
        warehouse_master=[warehouse("W1"), warehouse("W2")],
        sales_invoice=[
            invoice(f"V{net}", customer=customer_id, posting_date=f"2026-{month}-09")
            for customer_id, month, _, net in sales_rows
        ],
        sales_invoice_item=[
            line(f"L{net}", f"V{net}", item_code=code, base_net_amount=net)
            for *_, code, net in sales_rows
        ],
        sales_order=[order()],
        sales_order_item=[line("ordered", "O1", item_code="sock")],
        stock_ledger_entry=[
            ledger_entry(name, actual_qty=1, **dict(zip(ledger_cols, row, strict=True)))
            for name, *row in ledger_rows
        ],
    )


def test_current_balance_uses_lexicographically_highest_id_on_latest_day(spark, shop):
    actual = collect_by_key(
        inventory.current_stock_by_location(spark, shop),
        "item_code",
        "current_qty",
        "moved_on_last_day",
    )
    assert actual == {"coat": (4, True), "sock": (None, False)}


def test_lists_all_latest_day_entries_per_position(spark, shop):
    assert sorted(values(inventory.latest_day_balances(spark, shop), "entry_id")) == [
        "E10",
        "E2",
        "E9",
    ]


def test_last_day_stock_value_sums_all_entries(spark, shop):
    actual = collect_by_key(
        inventory.last_day_stock_value(spark, shop),
        "warehouse_id",
        "entry_count",
        "stock_value",
    )
    assert actual == {"W1": (2, 900), None: (1, 1)}


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), {None: 407, "W1": 400, "W2": 7, "Coats": 400, "Socks": 7}),
        (Selection({"item.item_group": ["Socks"]}), {None: 7, "W2": 7, "Socks": 7}),
        (
            Selection({"warehouse": ["W1"]}, FEBRUARY),
            {None: 900, "W1": 900, "Coats": 900},
        ),
    ],
)
def test_filtered_inventory_is_valued_as_of_period_end(
    spark, shop, selection, expected
):
    assert (
        collect_by_key(
            inventory.inventory_position(spark, shop, selection),
            "member",
            "stock_value",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("selection", "customers", "items"),
    [
        (
            Selection(period=FEBRUARY),
            [("C2", 30), ("C1", 5)],
            [("coat", 30), ("sock", 5)],
        ),
        (
            Selection({"customer.territory": ["South"]}),
            [("C2", 31)],
            [("coat", 30), ("sock", 1)],
        ),
        (
            Selection.parse(
                '{"item.brand": [null], "period": "2026-03-01..2026-03-31"}'
            ),
            [("C2", 1)],
            [("sock", 1)],
        ),
    ],
)
def test_rankings_apply_filters(spark, shop, selection, customers, items):
    assert (
        values(
            sales.top_customers(spark, shop, selection=selection),
            "customer_name",
            "revenue",
        )
        == customers
    )
    assert (
        values(
            sales.top_items(spark, shop, selection=selection), "item_name", "revenue"
        )
        == items
    )
    matrix_df = sales.customer_month_matrix(spark, shop, 2026, selection=selection)
    assert values(matrix_df, "customer_id", "year_revenue") == customers


def test_customer_acquired_before_period_is_not_counted_as_new(spark, shop):
    assert values(sales.customer_growth(spark, shop, Selection(period=FEBRUARY))) == [
        (FEBRUARY.first, 1, 2)
    ]
    socks_growth_df = sales.customer_growth(
        spark, shop, Selection({"item.item_group": ["Socks"]})
    )
    assert values(socks_growth_df) == [
        (date(2026, 2, 1), 1, 1),
        (date(2026, 3, 1), 1, 2),
    ]


def test_drill_through_includes_status_when_requested(spark, shop):
    detail_df = transaction_detail(spark, shop, item_codes=["sock"], with_status=True)
    assert set(values(detail_df, "kind", "status")) == {
        ("invoice", "Sale"),
        ("order", "To Deliver"),
        ("movement", "IN"),
    }
