"""Named measures for the three transaction fact tables.

Each is an aggregate expression, so it works with any grouping: ``fact.groupBy(...).agg(revenue_net())``.
Sums are null when there are no non-null values, and ratios are null when the denominator is 0.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.amounts import ratio, total, total_or_zero
from tallyloom.warehouse.tables import INVOICE_LINES, MOVEMENTS, ORDER_LINES

Aggregate = Callable[[], Column]

# Dimensions with exactly one member per fact row and per document, respectively.
_ROW_ADDITIVE_DIMENSIONS = ("date", "customer", "item", "warehouse")
_DOCUMENT_ADDITIVE_DIMENSIONS = ("date", "customer")


@dataclass(frozen=True)
class Measure:
    """An aggregate over one fact table.

    ``adds_up_over`` lists the dimensions over which the measure is additive. ``needs_lines`` means it requires
    line-level rows instead of document-level totals. ``fields`` lists the dimension fields it reads.
    """

    aggregate: Aggregate
    fact: str
    adds_up_over: tuple[str, ...] = ()
    needs_lines: bool = False
    fields: tuple[str, ...] = ()


MEASURES: dict[str, Measure] = {}


def measure(
    fact: str,
    additive_dimensions: tuple[str, ...] = (),
    *,
    needs_lines: bool = False,
    fields: tuple[str, ...] = (),
) -> Callable[[Aggregate], Aggregate]:
    """Register the decorated function in ``MEASURES`` under its own name."""

    def register(aggregate: Aggregate) -> Aggregate:
        MEASURES[aggregate.__name__] = Measure(
            aggregate, fact, additive_dimensions, needs_lines, fields
        )
        return aggregate

    return register


@measure(INVOICE_LINES, _ROW_ADDITIVE_DIMENSIONS)
def revenue_sales() -> Column:
    """Revenue excluding return lines."""
    return total("signed_net_amount", ~F.col("is_return"))


@measure(INVOICE_LINES, _ROW_ADDITIVE_DIMENSIONS)
def revenue_returns() -> Column:
    """Signed value of returns, normally negative."""
    return total("signed_net_amount", F.col("is_return"))


@measure(INVOICE_LINES, _ROW_ADDITIVE_DIMENSIONS)
def revenue_net() -> Column:
    """Revenue net of returns."""
    return total("signed_net_amount")


@measure(INVOICE_LINES, _ROW_ADDITIVE_DIMENSIONS)
def qty_sold() -> Column:
    """Quantity sold, excluding return lines."""
    return total("qty", ~F.col("is_return"))


@measure(INVOICE_LINES, _ROW_ADDITIVE_DIMENSIONS)
def invoiced_qty() -> Column:
    """Total quantity as stored on all lines, including returns."""
    return total("qty")


@measure(INVOICE_LINES, _DOCUMENT_ADDITIVE_DIMENSIONS)
def invoice_count() -> Column:
    """Number of distinct invoices, including returns."""
    return F.count_distinct("invoice_id")


@measure(INVOICE_LINES, ("customer",), fields=("customer.customer_id",))
def customer_count() -> Column:
    """Number of distinct invoiced customers. As in BI tools, all unmatched customers count as one blank member."""
    has_unmatched = F.expr(
        "count_if(invoice_id IS NOT NULL AND customer__customer_id IS NULL) > 0"
    )
    return F.count_distinct("customer__customer_id") + has_unmatched.cast("int")


@measure(INVOICE_LINES)
def average_order_value() -> Column:
    """Sales revenue per invoice, where returns count as invoices."""
    return ratio(revenue_sales(), invoice_count())


@measure(INVOICE_LINES)
def revenue_per_invoice() -> Column:
    """Net revenue per invoice."""
    return ratio(revenue_net(), invoice_count())


@measure(INVOICE_LINES, fields=("customer.customer_id",))
def revenue_per_customer() -> Column:
    """Net revenue per customer."""
    return ratio(revenue_net(), customer_count())


@measure(INVOICE_LINES, needs_lines=True)
def average_line_value() -> Column:
    """Mean signed amount per line, ignoring nulls."""
    return ratio(revenue_net(), F.count("signed_net_amount"))


@measure(INVOICE_LINES)
def return_rate_pct() -> Column:
    """Returned quantity as a percentage of all invoiced quantity."""
    return ratio(total_or_zero("qty", F.col("is_return")) * 100, invoiced_qty())


@measure(ORDER_LINES, _ROW_ADDITIVE_DIMENSIONS)
def order_value() -> Column:
    """Net amount ordered."""
    return total("net_amount")


@measure(ORDER_LINES, _ROW_ADDITIVE_DIMENSIONS)
def order_qty() -> Column:
    """Quantity ordered."""
    return total("qty")


@measure(ORDER_LINES, _DOCUMENT_ADDITIVE_DIMENSIONS)
def order_count() -> Column:
    """Number of distinct orders."""
    return F.count_distinct("order_id")


@measure(ORDER_LINES, needs_lines=True)
def items_per_order() -> Column:
    """Mean number of lines per order."""
    return ratio(F.count("order_id"), order_count())


@measure(ORDER_LINES, needs_lines=True)
def average_unit_price() -> Column:
    """Unweighted mean of each line's net amount per unit."""
    return F.avg(ratio("net_amount", "qty"))


@measure(MOVEMENTS)
def current_stock() -> Column:
    """Maximum stock balance recorded on the group's latest calendar date."""
    return _max_on_latest_date("qty_after_transaction")


@measure(MOVEMENTS)
def stock_value() -> Column:
    """Maximum stock value recorded on the group's latest calendar date."""
    return _max_on_latest_date("stock_value")


@measure(MOVEMENTS, _ROW_ADDITIVE_DIMENSIONS)
def inbound_qty() -> Column:
    """Quantity received."""
    return total("actual_qty", F.col("actual_qty") > 0)


@measure(MOVEMENTS, _ROW_ADDITIVE_DIMENSIONS)
def outbound_qty() -> Column:
    """Quantity issued, as a negative number."""
    return total("actual_qty", F.col("actual_qty") < 0)


@measure(MOVEMENTS, _ROW_ADDITIVE_DIMENSIONS)
def stock_value_change() -> Column:
    """Net change in stock value."""
    return total("stock_value_difference")


@measure(MOVEMENTS)
def stock_turnover() -> Column:
    """Quantity issued divided by the mean balance per ledger entry; negative when stock is positive."""
    return ratio(
        outbound_qty(),
        ratio(total("qty_after_transaction"), F.count("qty_after_transaction")),
    )


def _max_on_latest_date(column: str) -> Column:
    return F.max(F.struct("date_id", column))[column]
