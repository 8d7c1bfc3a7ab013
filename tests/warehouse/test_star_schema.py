from datetime import date, timedelta
from decimal import Decimal

from tallyloom.warehouse import tables
from tallyloom.warehouse.dimensions import dim_date
from tests.support.exports import (
    customer,
    ledger_entry,
    invoice,
    item,
    line,
    order,
    warehouse,
)
from tests.support.spark import collect_by_key, values


def calendar_row(day):
    return {
        "date_id": int(f"{day:%Y%m%d}"),
        "full_date": day,
        "year": day.year,
        "quarter": (day.month + 2) // 3,
        "month": day.month,
        "month_name": f"{day:%B}",
        "week_of_year": day.isocalendar().week,
        "day_of_week": day.isoweekday() % 7,
        "day_name": f"{day:%A}",
        "day_of_month": day.day,
        "is_weekend": day.isoweekday() > 5,
        "fiscal_year": str(day.year - (day.month < 4)),
    }


def test_date_dimension_matches_python_datetime(spark):
    expected = [
        calendar_row(date(2020, 1, 1) + timedelta(days)) for days in range(4018)
    ]
    assert [row.asDict() for row in dim_date(spark).collect()] == expected
    assert expected[-1]["date_id"] == 20301231


def test_surrogate_keys_are_contiguous_after_filtering(mart):
    rows = [customer("C9"), customer("c1"), customer("C5", disabled=1), customer("C10")]
    dimension_df = mart(customer_master=rows).table(tables.DIM_CUSTOMER)
    assert collect_by_key(dimension_df, "customer_id", "customer_key") == {
        "C10": 1,
        "C9": 2,
        "c1": 3,
    }


def test_duplicate_item_code_does_not_fan_out_fact_rows(mart):
    items = [
        item("B", item_code="I1"),
        item("A", item_code=None),
        item("C", item_code="I1"),
    ]
    stock_mart = mart(
        item_master=items,
        stock_ledger_entry=[ledger_entry("E1"), ledger_entry("E2", item_code=None)],
    )
    assert collect_by_key(
        stock_mart.table(tables.MOVEMENTS), "entry_id", "item_key"
    ) == {"E1": 2, "E2": None}


def test_order_before_dim_date_range_has_delivery_date_key_but_null_order_date_key(
    mart,
):
    fact_df = mart(
        customer_master=[customer()],
        warehouse_master=[warehouse()],
        sales_order=[order(transaction_date="2019-12-31")],
        sales_order_item=[
            line("L1", "O1", qty="2.5", rate="0.402", delivery_date="2026-01-01")
        ],
    ).table(tables.ORDER_LINES)
    assert values(fact_df, "order_date_id", "delivery_date_id", "gross_amount") == [
        (None, 20191231, Decimal("1.01"))
    ]
    assert values(fact_df, "fact_key", "customer_key", "item_key", "warehouse_key") == [
        (1, 1, None, 1)
    ]


def test_return_amounts_are_negated_regardless_of_source_sign(mart):
    lines = [
        ("sale", "V1", 100),
        ("positive", "R1", 100),
        ("negative", "R1", -100),
        ("blank", "R1", None),
    ]
    fact_df = mart(
        sales_invoice=[invoice("V1"), invoice("R1", is_return=1)],
        sales_invoice_item=[
            line(name, parent, base_net_amount=amount) for name, parent, amount in lines
        ],
    ).rows(tables.INVOICE_LINES)
    signed_amounts = collect_by_key(fact_df, "item_id", "signed_net_amount")
    assert signed_amounts == {
        "sale": 100,
        "positive": -100,
        "negative": 100,
        "blank": None,
    }
    assert set(values(fact_df, "qty")) == {1}


def test_movement_type_is_zero_for_zero_or_null_quantity(mart):
    fact_df = mart(
        stock_ledger_entry=[
            ledger_entry(str(qty), actual_qty=qty) for qty in (1, -1, 0, None)
        ]
    ).rows(tables.MOVEMENTS)
    assert values(fact_df, "movement_type") == ["IN", "OUT", "ZERO", "ZERO"]
