"""Builders for the three transaction fact tables. The mart adds their surrogate keys.

Facts also keep the natural keys ``customer``, ``item_code`` and ``warehouse``. These stay stable when
each load reassigns the surrogate keys, and show what an unmatched row referenced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import line_value, total
from tallyloom.functions.columns import alias_columns
from tallyloom.functions.dates import DEFAULT_CALENDAR, Period, date_id
from tallyloom.operators.joins import lookup_join

# Returns are negated regardless of their stored sign, so they should be entered with positive amounts.
SIGNED_NET_AMOUNT = "if(is_return, -net_amount, net_amount) AS signed_net_amount"


def fact_sales_order_line(
    lines: DataFrame, orders: DataFrame, calendar: Period = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row per order line, keyed by ``item_id``. The delivery date key may fall outside the calendar."""
    headers = _select_order_headers(orders).withColumns(
        {
            "order_date_id": calendar.date_id("order_date"),
            "delivery_date_id": date_id(
                F.coalesce("expected_delivery_date", "order_date")
            ),
        }
    )
    return lookup_join(
        _select_lines_with_gross_amount(
            lines, "order_id", "delivery_date AS line_delivery_date"
        ),
        headers,
        "order_id",
        "inner",
    )


def fact_sales_invoice_line(
    lines: DataFrame, invoices: DataFrame, calendar: Period = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row per invoice line, keyed by ``item_id``. The due date key may fall outside the calendar."""
    headers = _select_invoice_headers(invoices).withColumns(
        {
            "invoice_date_id": calendar.date_id("invoice_date"),
            "due_date_id": date_id(F.coalesce("payment_due_date", "invoice_date")),
        }
    )
    joined_df = lookup_join(
        _select_lines_with_gross_amount(
            lines, "invoice_id", "so_detail AS order_line_id"
        ),
        headers,
        "invoice_id",
        "inner",
    )
    return joined_df.selectExpr("*", SIGNED_NET_AMOUNT)


def fact_stock_movement(
    ledger: DataFrame, calendar: Period = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row per ledger entry, with its movement type. Source balances are not recomputed."""
    qty = F.col("actual_qty")
    movement_type = F.when(qty > 0, "IN").when(qty < 0, "OUT").otherwise("ZERO")
    entries = ledger.drop("creation", "modified", "posting_time").withColumnRenamed(
        "posting_date", "transaction_date"
    )
    return entries.withColumns(
        {
            "date_id": calendar.date_id("transaction_date"),
            "movement_type": movement_type,
        }
    )


def order_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum order lines by order. Aggregating before the join shuffles only one row per order."""
    return _sum_lines_by_document(lines, "order_id").join(
        _select_order_headers(orders), "order_id"
    )


def invoice_totals(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Sum invoice lines by invoice. Aggregating before the join shuffles only one row per invoice."""
    joined_df = _sum_lines_by_document(lines, "invoice_id").join(
        _select_invoice_headers(invoices), "invoice_id"
    )
    return joined_df.selectExpr("*", SIGNED_NET_AMOUNT)


def _select_order_headers(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(
        "order_id",
        *_get_party_columns(orders),
        "status",
        "transaction_date AS order_date",
        "posting_date AS order_posted_date",
        "delivery_date AS expected_delivery_date",
    )


def _select_invoice_headers(invoices: DataFrame) -> DataFrame:
    date_exprs = ("posting_date AS invoice_date", "due_date AS payment_due_date")
    return invoices.selectExpr(
        "invoice_id",
        *_get_party_columns(invoices),
        *date_exprs,
        "is_return",
        "return_against",
    )


def _get_party_columns(headers: DataFrame) -> list[str]:
    """Return the buyer and seller column names, including ``customer_key`` if the mart has added it."""
    return [
        name
        for name in ("customer_key", "customer", "company", "territory")
        if name in headers.columns
    ]


def _select_lines_with_gross_amount(lines: DataFrame, *extra_exprs: str) -> DataFrame:
    measure_exprs = (
        "qty",
        "rate AS unit_price",
        "discount_percentage",
        "amount",
        "net_amount",
    )
    selected_df = lines.selectExpr(
        "item_id", "item_code", "warehouse", *measure_exprs, *extra_exprs
    )
    return selected_df.withColumn("gross_amount", line_value("qty", "unit_price"))


def _sum_lines_by_document(lines: DataFrame, document_id_column: str) -> DataFrame:
    return lines.groupBy(document_id_column).agg(
        *alias_columns(qty=total("qty"), net_amount=total("net_amount"))
    )
