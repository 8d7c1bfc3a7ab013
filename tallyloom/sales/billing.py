"""Reports on order billing, returns, credit exposure, receivables ageing and margin."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import MONEY, TOTAL, line_value, total, total_or_zero
from tallyloom.functions.columns import alias_columns
from tallyloom.functions.dates import days_before
from tallyloom.operators.asof import asof_join
from tallyloom.operators.joins import union_all
from tallyloom.operators.ranking import last_per_key
from tallyloom.warehouse.positions import POSITION_KEY

UNSETTLED_INVOICE_STATUSES = ("Unpaid", "Overdue", "Partly Paid")
UNBILLED_ORDER_STATUSES = ("To Bill", "To Deliver and Bill")

AGEING_BUCKETS = {
    "not_due": "days_late <= 0",
    "late_1_30": "days_late BETWEEN 1 AND 30",
    "late_31_60": "days_late BETWEEN 31 AND 60",
    "late_61_90": "days_late BETWEEN 61 AND 90",
    "late_over_90": "days_late > 90",
    "undated": "days_late IS NULL",
}


def order_line_billing(order_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Compute each order line's billed and returned quantities, and the delay until its first invoice.

    ``open_qty`` is negative for over-billed lines, and ``days_late`` is negative for lines billed early.
    """
    is_return = F.col("is_return")
    billing_totals = invoice_lines.groupBy("order_line_id").agg(
        *alias_columns(
            billed=total("qty", ~is_return),
            returned=total(F.abs("qty"), is_return),
            first_invoice_date=F.min(F.when(~is_return, F.col("invoice_date"))),
        )
    )
    joined_df = order_lines.withColumnRenamed("item_id", "order_line_id").join(
        billing_totals, "order_line_id", "left"
    )
    return joined_df.selectExpr(
        "order_line_id",
        "order_id",
        "item_code",
        "zeroifnull(qty) AS ordered_qty",
        "zeroifnull(billed) AS billed_qty",
        "zeroifnull(returned) AS returned_qty",
        f"cast(zeroifnull(qty) - zeroifnull(billed) AS {TOTAL}) AS open_qty",
        "first_invoice_date",
        "datediff(first_invoice_date, coalesce(line_delivery_date, expected_delivery_date)) AS days_late",
    )


def returns_against_invoices(lines: DataFrame) -> DataFrame:
    """Compare each item's returned quantity with the quantity sold on the original invoice.

    Sales and returns are grouped together by original invoice, so the lines are scanned once.
    """
    is_return = F.col("is_return")
    qty = F.zeroifnull("qty")
    invoice_date = F.col("invoice_date")
    original_invoice = F.expr(
        "if(is_return, return_against, invoice_id) AS return_against"
    )
    agg_exprs = alias_columns(
        return_count=F.count_distinct(F.when(is_return, F.col("invoice_id"))),
        returned_qty=total(F.abs(qty), is_return),
        sold_qty=total(qty, ~is_return),
        days_to_return=F.datediff(
            F.min(F.when(is_return, invoice_date)),
            F.min(F.when(~is_return, invoice_date)),
        ),
    )
    totals = (
        lines.filter("is_return OR item_code IS NOT NULL")
        .groupBy(original_invoice, "item_code")
        .agg(*agg_exprs)
    )
    status = (
        F.when(F.isnull("sold_qty"), "UNMATCHED")
        .when(F.col("returned_qty") > F.col("sold_qty"), "OVER_RETURNED")
        .otherwise("OK")
    )
    metric_columns = ("return_count", "returned_qty", "sold_qty")
    returned_items = totals.filter("return_count > 0")
    return returned_items.select(
        "return_against",
        "item_code",
        *metric_columns,
        status.alias("match_status"),
        "days_to_return",
    )


def credit_limit_exposure(
    customers: DataFrame, invoices: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compare each customer's unsettled invoices and unbilled orders with the credit limit (unlimited if 0 or null)."""
    unsettled = invoices.filter(F.col("status").isin(*UNSETTLED_INVOICE_STATUSES))
    unbilled = orders.filter(F.col("status").isin(*UNBILLED_ORDER_STATUSES))
    open_amounts = union_all(
        [
            unsettled.selectExpr("customer", "grand_total AS owed"),
            unbilled.selectExpr("customer", "grand_total AS due"),
        ]
    )
    totals = open_amounts.groupBy("customer").agg(
        *alias_columns(owed=total("owed"), due=total("due"))
    )
    exposure_df = customers.join(totals, "customer", "left").selectExpr(
        "customer AS customer_id",
        "credit_limit",
        "zeroifnull(owed) AS unsettled_invoices",
        "zeroifnull(due) AS unbilled_orders",
        f"cast(zeroifnull(owed) + zeroifnull(due) AS {TOTAL}) AS exposure",
    )
    return exposure_df.selectExpr(
        "*", "(credit_limit > 0 AND exposure > credit_limit) IS TRUE AS is_over_limit"
    )


def receivables_ageing(invoices: DataFrame, as_of: date) -> DataFrame:
    """Group each customer's unsettled invoices into ``AGEING_BUCKETS``, excluding those posted after ``as_of``.

    A null due date falls back to the posting date. Invoices with neither date go in the ``undated`` bucket.
    """
    is_posted = F.isnull("posting_date") | (F.col("posting_date") <= as_of)
    unsettled = invoices.filter(
        F.col("status").isin(*UNSETTLED_INVOICE_STATUSES) & is_posted
    )
    aged_invoices = unsettled.withColumn(
        "days_late", days_before(as_of, F.coalesce("due_date", "posting_date"))
    )
    bucket_totals = {
        name: total_or_zero("grand_total", F.expr(condition))
        for name, condition in AGEING_BUCKETS.items()
    }
    agg_exprs = alias_columns(
        invoice_count=F.count("*"),
        **bucket_totals,
        unsettled=total_or_zero("grand_total"),
    )
    return aged_invoices.groupBy("customer").agg(*agg_exprs)


def with_cost(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``cost`` using the item and warehouse valuation rate as of the invoice date; null if there is no rate."""
    rates = ledger.filter("valuation_rate IS NOT NULL").selectExpr(
        *POSITION_KEY, "posting_date AS invoice_date", "entry_id", "valuation_rate"
    )
    # Only each day's last rate can apply, so deduplicating limits even hot keys to one row per day in the join.
    daily_rates = last_per_key(
        rates, [*POSITION_KEY, "invoice_date"], ["entry_id"]
    ).drop("entry_id")
    lines_with_rate = asof_join(
        lines, daily_rates, POSITION_KEY, "invoice_date", "rate"
    )
    return lines_with_rate.withColumn(
        "cost", line_value("qty", "rate.valuation_rate")
    ).drop("rate")


def customer_margin(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute sales revenue, cost and margin per customer. Lines with no cost are counted but excluded from totals."""
    sales = lines.filter("NOT is_return").select(
        "item_id", "customer", *POSITION_KEY, "invoice_date", "qty", "net_amount"
    )
    has_cost = F.isnotnull("cost")
    revenue = total_or_zero("net_amount", has_cost)
    cost = F.zeroifnull(F.sum("cost")).cast(MONEY)
    agg_exprs = alias_columns(
        costed_lines=F.count_if(has_cost),
        uncosted_lines=F.count_if(~has_cost),
        costed_revenue=revenue,
        cost=cost,
        margin=(revenue - cost).cast(TOTAL),
    )
    return with_cost(sales, ledger).groupBy("customer").agg(*agg_exprs)
