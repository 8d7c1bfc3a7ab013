"""Revenue by customer, product and attribute.

"Sales" metrics exclude returns and "net" metrics include them. Amounts are aggregated per customer or
item before joining a dimension, so high-volume customers or items do not skew the join.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import ratio, total, total_or_zero
from tallyloom.functions.columns import alias_columns
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ranking import top
from tallyloom.operators.split_window import BucketedWindow
from tallyloom.sources.scratch import materialize


def top_customers(invoices: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by sales revenue, combining those with the same name and group."""
    group_cols = ["customer_name", "customer_group"]
    sales = aggregate_sales_by(invoices, "customer").join(customers, "customer")
    return top(
        sales.groupBy(*group_cols).agg(total("revenue").alias("revenue")),
        n,
        "revenue",
        group_cols,
    )


def top_items(lines: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` items by sales revenue, combining those with the same name and group."""
    group_cols = ["item_name", "item_group"]
    sales = aggregate_sales_by(lines, "item_code").join(items, "item_code")
    totals = sales.groupBy(*group_cols).agg(
        *alias_columns(qty_sold=total("qty_sold"), revenue=total("revenue"))
    )
    return top(totals, n, "revenue", group_cols)


def item_abc_classes(lines: DataFrame, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Rank all sold item codes and assign ABC classes based on the revenue share of higher-ranked items.

    Class A covers the best sellers that together reach ``a_pct`` of revenue, and class B continues to ``b_pct``.
    Items with null, zero or negative revenue do not contribute to the shares and fall into class C.
    """
    sales = materialize(
        aggregate_sales_by(lines, "item_code")
        .dropna(subset="item_code")
        .fillna(0, "revenue")
    )
    clamped_revenue = F.greatest("revenue", F.lit(0))
    window = BucketedWindow(sales, [], [-F.col("revenue"), "item_code"])
    ranked = window.preceding(
        sales, sums={"items_above": F.lit(1), "revenue_above": clamped_revenue}
    )
    scaled_preceding = F.col("revenue_above") * 100
    grand_total = sales.agg(total(clamped_revenue)).scalar()
    metrics = alias_columns(
        place=F.col("items_above") + 1,
        revenue="revenue",
        cumulative_pct=ratio(scaled_preceding + clamped_revenue * 100, grand_total),
        abc_class=F.when(scaled_preceding < grand_total * a_pct, "A")
        .when(scaled_preceding < grand_total * b_pct, "B")
        .otherwise("C"),
    )
    return ranked.select("item_code", *metrics)


def revenue_by_item_group(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Return sales revenue and quantity per item master group, in descending order of revenue."""
    sales = aggregate_sales_by(lines, "item_code").join(items, "item_code")
    totals = sales.groupBy("item_group").agg(
        *alias_columns(net_revenue=total("revenue"), qty_sold=total("qty_sold"))
    )
    return totals.orderBy(F.desc("net_revenue"))


def revenue_by_customer_group(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Return sales revenue and buyer count per customer master group, in descending order of revenue."""
    sales = aggregate_sales_by(invoices, "customer").join(customers, "customer")
    totals = sales.groupBy("customer_group").agg(
        *alias_columns(revenue=total("revenue"), num_customers=F.count("*"))
    )
    return totals.orderBy(F.desc("revenue"))


def sales_by_attribute(
    lines: DataFrame,
    items: DataFrame,
    assignments: DataFrame,
    attributes: Collection[str],
) -> DataFrame:
    """Return quantity and revenue per value of the given attributes, both excluding and including returns.

    A line is counted once per attribute assignment of its item, so a duplicate assignment double-counts it.
    """
    is_sale = ~F.col("is_return")
    metrics = {
        "qty_sold": total("qty", is_sale),
        "revenue": total("signed_net_amount", is_sale),
        "qty_with_returns": total("qty"),
        "revenue_with_returns": total("signed_net_amount"),
    }
    per_item = (
        lines.groupBy("item_code")
        .agg(*alias_columns(**metrics))
        .join(items, "item_code", "left_semi")
    )
    joined = lookup_join(
        assignments.filter(F.col("attribute").isin(*attributes)),
        per_item,
        "item_code",
        "inner",
    )
    return joined.groupBy("attribute", "attribute_value").agg(
        *(total(name).alias(name) for name in metrics)
    )


def customer_month_matrix(
    invoices: DataFrame, customers: DataFrame, n: int = 10
) -> DataFrame:
    """Pivot one year's invoices into monthly sales revenue columns for the top ``n`` customers."""
    month_filters = {
        f"m{month:02d}": F.expr(f"month(invoice_date) = {month}")
        for month in range(1, 13)
    }
    metrics = {
        name: total_or_zero("net_amount", condition)
        for name, condition in month_filters.items()
    }
    sales = invoices.filter("NOT is_return")
    per_customer = sales.groupBy("customer").agg(
        *alias_columns(**metrics, year_revenue=total_or_zero("net_amount"))
    )
    matrix = customers.join(per_customer, "customer").withColumnRenamed(
        "customer", "customer_id"
    )
    return matrix.orderBy(F.desc("year_revenue"), "customer_id").limit(n)


def aggregate_sales_by(invoices: DataFrame, key: str) -> DataFrame:
    """Aggregate ``revenue`` and ``qty_sold`` by ``key``, excluding returns."""
    return (
        invoices.filter("NOT is_return")
        .groupBy(key)
        .agg(*alias_columns(revenue=total("net_amount"), qty_sold=total("qty")))
    )
