"""Monthly sales trends. Inputs are fact rows dated within the calendar range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import change_pct, total
from tallyloom.functions.columns import alias_columns
from tallyloom.functions.dates import date_attributes, month_start
from tallyloom.operators.series import MONTH_COL, monthly_window, fill_missing_months


def monthly_revenue(invoices: DataFrame) -> DataFrame:
    """Return sales revenue, sales invoice count and net revenue for each month with invoices."""
    is_sale = ~F.col("is_return")
    metrics = alias_columns(
        sales_revenue=total("signed_net_amount", is_sale),
        invoices=F.count_distinct(F.when(is_sale, F.col("invoice_id"))),
        net_revenue=total("signed_net_amount"),
    )
    return invoices.groupBy(month_start("invoice_date").alias(MONTH_COL)).agg(*metrics)


def monthly_net_revenue(invoices: DataFrame) -> DataFrame:
    """Return revenue net of returns by year and month."""
    return (
        monthly_revenue(invoices)
        .orderBy(MONTH_COL)
        .select(*date_attributes(MONTH_COL, "year", "month"), "net_revenue")
    )


def monthly_sales_trend(invoices: DataFrame) -> DataFrame:
    """Return sales revenue and invoice count for each month with sales."""
    per_month = monthly_revenue(invoices.filter("NOT is_return")).orderBy(MONTH_COL)
    return per_month.select(
        *date_attributes(MONTH_COL, "year", "month_name"),
        *alias_columns(revenue="sales_revenue"),
        "invoices",
    )


def revenue_vs_prior_period(invoices: DataFrame) -> DataFrame:
    """Compare each month's revenue with the previous calendar month's, including months without invoices."""
    prior_revenue = F.lag("net_revenue").over(monthly_window())
    return fill_missing_months(monthly_revenue(invoices)).select(
        *date_attributes(MONTH_COL, "year", "month", "month_name"),
        "sales_revenue",
        "invoices",
        "net_revenue",
        *alias_columns(
            prior_net_revenue=prior_revenue,
            change_pct=change_pct(F.col("net_revenue"), prior_revenue),
        ),
    )


def customer_growth(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Count new and cumulative customers by first invoice month, including months with no new customers."""
    cohorts = invoices.groupBy("customer").agg(
        month_start(F.min("invoice_date")).alias(MONTH_COL)
    )
    counts = (
        cohorts.join(customers, "customer", "left_semi")
        .groupBy(MONTH_COL)
        .agg(F.count("*").alias("new_customers"))
    )
    return fill_missing_months(counts).withColumn(
        "total_customers", F.sum("new_customers").over(monthly_window())
    )


def monthly_orders_by_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ordered quantity and value by customer name and month of the year, summed across all years."""
    grouped = orders.groupBy("customer", *date_attributes("order_date", "month_name"))
    totals = grouped.agg(
        *alias_columns(qty=total("qty"), net_amount=total("net_amount"))
    )
    grouped_by_name = totals.join(customers, "customer").groupBy(
        "customer_name", "month_name"
    )
    return grouped_by_name.agg(
        *alias_columns(total_qty=total("qty"), total_value=total("net_amount"))
    )
