"""Dashboard queries that run against the export or stored warehouse at ``path``."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyloom.dashboards import detail
from tallyloom.dashboards.comparison import compare_periods
from tallyloom.dashboards.measures import MEASURES
from tallyloom.dashboards.slicing import Selection, rollup_measures, slice_measures
from tallyloom.functions.dates import Period
from tallyloom.warehouse.storage import open_mart
from tallyloom.warehouse.tables import INVOICE_LINES, MOVEMENTS, ORDER_LINES

Slicers = Mapping[str, Collection[Any]]

CALENDAR_HIERARCHY = ("date.year", "date.month", "date.week_of_year", "date.full_date")
FISCAL_HIERARCHY = (
    "date.fiscal_year",
    "date.quarter",
    "date.month",
    "date.week_of_year",
)
PRODUCT_HIERARCHY = ("item.item_group", "item.brand", "item.item_name")
CUSTOMER_HIERARCHY = (
    "customer.territory",
    "customer.customer_group",
    "customer.customer_name",
)

# Default slicers for the revenue dashboard: the core colours in the main territories.
CORE_RANGE_SLICERS: Slicers = {
    "customer.territory": ("North", "West", "South"),
    "attribute.COLOUR": ("INK BLUE", "CHALK", "SOOT"),
}


def invoice_measures(
    spark: SparkSession, path: str, by: Sequence[str] = ("company", "territory")
) -> DataFrame:
    """Compute the revenue, quantity, customer and return measures for the sales dashboard."""
    return slice_measures(open_mart(spark, path), _get_fact_measures(INVOICE_LINES), by)


def order_measures(
    spark: SparkSession, path: str, by: Sequence[str] = ("company", "status")
) -> DataFrame:
    """Compute the sales order measures."""
    return slice_measures(open_mart(spark, path), _get_fact_measures(ORDER_LINES), by)


def stock_measures(
    spark: SparkSession, path: str, by: Sequence[str] = ("item_code",)
) -> DataFrame:
    """Compute stock, flow and turnover measures for movements of known items within the calendar's date range."""
    mart = open_mart(spark, path)
    return slice_measures(
        mart,
        _get_fact_measures(MOVEMENTS),
        by,
        Selection(period=mart.calendar, matched=["item"]),
    )


def return_rate(spark: SparkSession, path: str) -> DataFrame:
    """Report returned quantity as a percentage of all invoiced quantity."""
    return slice_measures(open_mart(spark, path), ["return_rate_pct"])


def ad_hoc_measures(
    spark: SparkSession,
    path: str,
    measures: Sequence[str] = (
        "revenue_net",
        "invoice_count",
        "order_value",
        "inbound_qty",
        "outbound_qty",
    ),
    by: Sequence[str] = (
        "date.fiscal_year",
        "item.item_group",
        "warehouse.company",
        "attribute.SIZE",
    ),
    slicers: Slicers | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute measures from any of the three fact tables with the given grouping and slicers."""
    return slice_measures(
        open_mart(spark, path), measures, by, Selection(slicers or {}, period)
    )


def sliced_revenue(
    spark: SparkSession,
    path: str,
    measures: Sequence[str] = ("revenue_net", "invoice_count"),
    by: Sequence[str] = ("item.brand", "customer.customer_group"),
    slicers: Slicers = CORE_RANGE_SLICERS,
    period: Period | None = None,
) -> DataFrame:
    """Compute a filtered view of the revenue dashboard, by default for the current and previous fiscal years."""
    mart = open_mart(spark, path)
    period = period or Period.fiscal_years_to(mart.as_of, years=2)
    return slice_measures(
        mart, measures, by, Selection(slicers, period, matched=["customer", "item"])
    )


def sales_overview(
    spark: SparkSession,
    path: str,
    measures: Sequence[str] = (
        "revenue_net",
        "order_count",
        "qty_sold",
        "return_rate_pct",
    ),
    by: Sequence[str] = ("company",),
    slicers: Slicers | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compare sales KPIs year over year, by default for the fiscal year to date."""
    mart = open_mart(spark, path)
    period = period or Period.fiscal_years_to(mart.as_of)
    return compare_periods(
        mart, measures, by, Selection(slicers or {}, period), period.a_year_earlier()
    )


def calendar_rollup(
    spark: SparkSession,
    path: str,
    measures: Sequence[str] = ("revenue_net", "invoice_count"),
) -> DataFrame:
    """Roll up net revenue by year, month, week and day."""
    mart = open_mart(spark, path)
    return rollup_measures(
        mart, measures, CALENDAR_HIERARCHY, Selection(period=mart.calendar)
    )


def fiscal_order_rollup(
    spark: SparkSession,
    path: str,
    measures: Sequence[str] = ("order_value", "order_qty", "order_count"),
) -> DataFrame:
    """Roll up order intake by fiscal year, quarter, month and week."""
    mart = open_mart(spark, path)
    return rollup_measures(
        mart, measures, FISCAL_HIERARCHY, Selection(period=mart.calendar)
    )


def product_rollup(
    spark: SparkSession,
    path: str,
    measures: Sequence[str] = ("revenue_net", "invoice_count"),
) -> DataFrame:
    """Roll up net revenue and distinct invoice count by product group, brand and item."""
    return rollup_measures(
        open_mart(spark, path), measures, PRODUCT_HIERARCHY, Selection(matched=["item"])
    )


def customer_rollup(
    spark: SparkSession,
    path: str,
    measures: Sequence[str] = ("revenue_net", "customer_count"),
) -> DataFrame:
    """Roll up net revenue and customer count by territory, customer group and customer."""
    return rollup_measures(
        open_mart(spark, path),
        measures,
        CUSTOMER_HIERARCHY,
        Selection(matched=["customer"]),
    )


def transaction_detail(
    spark: SparkSession,
    path: str,
    period: Period | None = None,
    customers: Collection[str] = (),
    item_codes: Collection[str] = (),
    warehouses: Collection[str] = (),
    with_status: bool = False,
) -> DataFrame:
    """Drill through to invoice lines, order lines and stock movements, by default for the current fiscal year."""
    mart = open_mart(spark, path)
    period = period or Period.fiscal_years_to(mart.as_of)
    return detail.transaction_detail(
        mart, period, customers, item_codes, warehouses, with_status
    )


def _get_fact_measures(fact: str) -> list[str]:
    return [name for name, measure in MEASURES.items() if measure.fact == fact]
