"""Entry points for running sales reports on the export or stored warehouse at ``path``."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.dashboards.slicing import SELECT_ALL, Selection, filter_fact_rows
from tallyloom.functions.dates import Period
from tallyloom.operators.series import MONTH_COL
from tallyloom.sales import billing, buyers, fulfillment, revenue, trends
from tallyloom.sources.folder import TableFolder
from tallyloom.sources.scratch import resolve_output_folder
from tallyloom.warehouse.storage import open_mart
from tallyloom.warehouse.tables import (
    DIM_ITEM_ATTRIBUTE,
    INVOICE_LINES,
    ORDER_LINES,
    ORDER_READINESS,
)


def top_customers(
    spark: SparkSession, path: str, n: int = 10, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the top ``n`` customers by sales revenue."""
    mart = open_mart(spark, path)
    invoices = filter_fact_rows(mart, INVOICE_LINES, selection, per_document=True)
    return revenue.top_customers(
        invoices, mart.customers("customer_name", "customer_group"), n
    )


def top_items(
    spark: SparkSession, path: str, n: int = 10, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the top ``n`` items by sales revenue."""
    mart = open_mart(spark, path)
    return revenue.top_items(
        filter_fact_rows(mart, INVOICE_LINES, selection),
        mart.items("item_name", "item_group"),
        n,
    )


def item_abc_classes(
    spark: SparkSession, path: str, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Classify each sold item as A, B or C by revenue share, to help prioritise shortages."""
    return revenue.item_abc_classes(
        open_mart(spark, path).rows(INVOICE_LINES), a_pct, b_pct
    )


def revenue_by_item_group(spark: SparkSession, path: str) -> DataFrame:
    """Sum sales revenue and quantity per item group."""
    mart = open_mart(spark, path)
    return revenue.revenue_by_item_group(
        mart.rows(INVOICE_LINES), mart.items("item_group")
    )


def revenue_by_customer_group(spark: SparkSession, path: str) -> DataFrame:
    """Sum sales revenue and count buyers per customer group."""
    mart = open_mart(spark, path)
    return revenue.revenue_by_customer_group(
        mart.document_sums(INVOICE_LINES), mart.customers("customer_group")
    )


def sales_by_attribute(
    spark: SparkSession,
    path: str,
    attributes: Collection[str] = ("COLOUR", "SIZE", "COMPOSITION"),
) -> DataFrame:
    """Break sales down by item attributes, with and without returns."""
    mart = open_mart(spark, path)
    return revenue.sales_by_attribute(
        mart.rows(INVOICE_LINES),
        mart.items(),
        mart.rows(DIM_ITEM_ATTRIBUTE),
        attributes,
    )


def customer_month_matrix(
    spark: SparkSession,
    path: str,
    year: int | None = None,
    n: int = 10,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Pivot the top customers' sales revenue by month, by default for the last full year.

    If the selection has a period, ``year`` defaults to the year in which that period ends.
    """
    mart = open_mart(spark, path)
    year = year or (
        selection.period.last.year if selection.period else mart.as_of.year - 1
    )
    invoices = filter_fact_rows(
        mart, INVOICE_LINES, selection.within(Period.year(year)), per_document=True
    )
    return revenue.customer_month_matrix(invoices, mart.customers("customer_name"), n)


def monthly_net_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Compute monthly revenue net of returns."""
    return trends.monthly_net_revenue(
        open_mart(spark, path).dated(INVOICE_LINES, per_document=True)
    )


def monthly_sales_trend(spark: SparkSession, path: str) -> DataFrame:
    """Compute sales revenue and invoice count per month."""
    return trends.monthly_sales_trend(
        open_mart(spark, path).dated(INVOICE_LINES, per_document=True)
    )


def monthly_revenue_trend(spark: SparkSession, path: str) -> DataFrame:
    """Compare sales and net revenue month over month."""
    return trends.revenue_vs_prior_period(
        open_mart(spark, path).dated(INVOICE_LINES, per_document=True)
    )


def customer_growth(
    spark: SparkSession, path: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count new and cumulative customers by the month of their first invoice.

    A selected period filters the output months. Customers invoiced before the period do not count as new.
    """
    mart = open_mart(spark, path)
    invoices = filter_fact_rows(
        mart, INVOICE_LINES, selection.with_history(mart.calendar), per_document=True
    )
    growth = trends.customer_growth(invoices, mart.customers())
    return growth.filter(
        growth[MONTH_COL] >= (selection.period or mart.calendar).first.replace(day=1)
    )


def monthly_orders_by_customer(spark: SparkSession, path: str) -> DataFrame:
    """Compute each customer's ordered quantity and value by month of the year."""
    mart = open_mart(spark, path)
    orders = mart.dated(ORDER_LINES, per_document=True)
    return trends.monthly_orders_by_customer(orders, mart.customers("customer_name"))


def past_due_summary(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """Summarise how many sales orders are past their delivery date, and by how long."""
    return fulfillment.past_due_summary(
        open_mart(spark, path, as_of).rows(ORDER_READINESS)
    )


def overdue_orders(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """List the sales orders that are past their delivery date."""
    return fulfillment.overdue_orders(
        open_mart(spark, path, as_of).rows(ORDER_READINESS)
    )


def orders_due_this_week(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """List the open sales orders due within seven days."""
    return fulfillment.orders_due_this_week(
        open_mart(spark, path, as_of).rows(ORDER_READINESS)
    )


def orders_overdue_or_due_soon(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """List the sales orders that are overdue or due within seven days."""
    return fulfillment.delivery_worklist(
        open_mart(spark, path, as_of).rows(ORDER_READINESS)
    )


def fulfillment_by_territory(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """Compare territories by their percentage of overdue sales orders."""
    return fulfillment.fulfillment_by_territory(
        open_mart(spark, path, as_of).rows(ORDER_READINESS)
    )


def order_line_billing(spark: SparkSession, path: str) -> DataFrame:
    """Match each order line to its invoices and returns."""
    mart = open_mart(spark, path)
    return billing.order_line_billing(mart.rows(ORDER_LINES), mart.rows(INVOICE_LINES))


def returns_against_invoices(spark: SparkSession, path: str) -> DataFrame:
    """Match returned goods to their original invoice, flagging unmatched returns and over-returns."""
    return billing.returns_against_invoices(open_mart(spark, path).rows(INVOICE_LINES))


def credit_limit_exposure(spark: SparkSession, path: str) -> DataFrame:
    """Compare each customer's unsettled invoices and unbilled orders with the credit limit."""
    mart = open_mart(spark, path)
    invoices = mart.staging.read("stg_sales_invoice")
    orders = mart.staging.whatever_owner("stg_sales_order")
    return billing.credit_limit_exposure(
        mart.customers("credit_limit"), invoices, orders
    )


def receivables_ageing(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """Group each customer's unsettled invoices into ageing buckets by days past due."""
    mart = open_mart(spark, path, as_of)
    return billing.receivables_ageing(
        mart.staging.read("stg_sales_invoice"), mart.as_of
    )


def customer_margin(spark: SparkSession, path: str) -> DataFrame:
    """Compute each customer's margin, costing every line at the valuation rate as of its invoice date."""
    mart = open_mart(spark, path)
    return billing.customer_margin(
        mart.rows(INVOICE_LINES), mart.staging.read("stg_stock_ledger")
    )


def approx_distinct_buyers(
    spark: SparkSession, path: str, target: str | None = None
) -> DataFrame:
    """Write monthly buyer sketches per item group, and estimate distinct buyers by month, year and overall."""
    mart = open_mart(spark, path)
    folder = TableFolder(spark, resolve_output_folder(spark, target))
    lines = mart.staging.lines_with_header(
        "stg_sales_invoice_item",
        customer="customer",
        invoice_date="posting_date",
        is_return="is_return",
    )
    sales = lines.filter("NOT is_return").filter(mart.calendar.covers("invoice_date"))
    folder.replace(buyers.BUYER_SKETCHES, buyers.build_monthly_buyer_sketches(sales))
    return buyers.estimate_buyers_by_period(folder.read(buyers.BUYER_SKETCHES))
