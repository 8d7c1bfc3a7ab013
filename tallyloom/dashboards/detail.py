"""Drill-through to individual transactions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import Period
from tallyloom.operators.joins import lookup_join, union_all
from tallyloom.warehouse import tables
from tallyloom.warehouse.mart import Mart

# Maps each record type to its fact table and its record ID, document ID, quantity and amount columns.
_TRANSACTION_SOURCES = {
    "invoice": (tables.INVOICE_LINES, "item_id", "invoice_id", "qty", "net_amount"),
    "order": (tables.ORDER_LINES, "item_id", "order_id", "qty", "net_amount"),
    "movement": (
        tables.MOVEMENTS,
        "entry_id",
        "voucher_no",
        "actual_qty",
        "stock_value_difference",
    ),
}
_STATUS_EXPRESSIONS = {
    "invoice": "if(is_return, 'Return', 'Sale')",
    "order": "status",
    "movement": "movement_type",
}


def transaction_detail(
    mart: Mart,
    period: Period,
    customers: Collection[str] = (),
    item_codes: Collection[str] = (),
    warehouses: Collection[str] = (),
    with_status: bool = False,
) -> DataFrame:
    """Return the invoice lines, order lines and stock movements in a period, with display names.

    Empty filters are ignored. Movements have no customer, so a customer filter excludes them.
    Records with no matching dimension row are kept with a null name. ``with_status`` adds a column
    with the order status, the movement direction, or whether the invoice is a sale or a return.
    """
    sales_df = union_all(
        _select_transactions(mart, record_type, period)
        for record_type in ("invoice", "order")
    )
    enriched_sales_df = lookup_join(
        sales_df, mart.customers("customer_name"), "customer"
    )
    records_df = union_all(
        [enriched_sales_df, _select_transactions(mart, "movement", period)]
    )
    for column, allowed_values in (
        ("customer", customers),
        ("item_code", item_codes),
        ("warehouse", warehouses),
    ):
        if allowed_values:
            records_df = records_df.filter(F.col(column).isin(*allowed_values))
    records_df = lookup_join(records_df, mart.items("item_name"), "item_code")
    records_df = lookup_join(records_df, mart.warehouses("warehouse_name"), "warehouse")
    name_cols = ("customer_name", "item_name", "warehouse_name")
    result_df = records_df.select(
        "kind",
        "record_id",
        "document_id",
        "record_date",
        *name_cols,
        "qty",
        "amount",
        "status",
    )
    return result_df if with_status else result_df.drop("status")


def _select_transactions(mart: Mart, record_type: str, period: Period) -> DataFrame:
    fact, record_id_col, document_id_col, qty_col, amount_col = _TRANSACTION_SOURCES[
        record_type
    ]
    table_spec = tables.MART_TABLES[fact]
    return mart.dated(fact, period).selectExpr(
        f"'{record_type}' AS kind",
        f"{record_id_col} AS record_id",
        f"{document_id_col} AS document_id",
        f"{table_spec.date} AS record_date",
        f"{qty_col} AS qty",
        f"{amount_col} AS amount",
        f"{_STATUS_EXPRESSIONS[record_type]} AS status",
        *(fk.via for fk in table_spec.links),
    )
