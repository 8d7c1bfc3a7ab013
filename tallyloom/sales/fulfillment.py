"""Reports on the sales order readiness snapshot, in which closed and completed orders can also be overdue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import rounded_ratio, share
from tallyloom.functions.columns import alias_columns

_DUE_SOON_CONDITION = "fulfillment_status = 'Due This Week'"
_WORKLIST_SORT_COLUMNS = ("expected_delivery_date", "order_id")
_ORDER_COLUMNS = ("order_id", "customer_name", "expected_delivery_date")


def past_due_summary(orders: DataFrame) -> DataFrame:
    """Return the overdue order count and the total, average and maximum days overdue."""
    order_count = F.count("*")
    total_days = F.sum("days_past_due")
    return orders.filter("is_overdue").agg(
        *alias_columns(
            report=F.lit("Orders Past Due"),
            total_overdue=order_count,
            total_days_overdue=total_days,
            avg_days_overdue=rounded_ratio(total_days, order_count),
            max_days_overdue=F.max("days_past_due"),
        )
    )


def overdue_orders(orders: DataFrame) -> DataFrame:
    """List overdue orders for escalation, longest overdue first."""
    return (
        orders.filter("is_overdue")
        .select(*_ORDER_COLUMNS, "days_past_due", "grand_total")
        .orderBy(*_WORKLIST_SORT_COLUMNS)
    )


def orders_due_this_week(orders: DataFrame) -> DataFrame:
    """List open orders due in the next seven days, earliest first."""
    return (
        orders.filter(_DUE_SOON_CONDITION)
        .select(*_ORDER_COLUMNS, "qty_ordered")
        .orderBy(*_WORKLIST_SORT_COLUMNS)
    )


def delivery_worklist(orders: DataFrame) -> DataFrame:
    """List orders that are overdue or due in the next seven days, sorted by expected delivery date."""
    worklist = orders.filter(f"is_overdue OR {_DUE_SOON_CONDITION}").selectExpr(
        "order_id",
        "if(is_overdue, 'Overdue', fulfillment_status) AS worklist",
        *_ORDER_COLUMNS[1:],
        "days_past_due",
        "grand_total",
        "qty_ordered",
    )
    return worklist.orderBy(*_WORKLIST_SORT_COLUMNS)


def fulfillment_by_territory(orders: DataFrame) -> DataFrame:
    """Compute the percentage of overdue orders per territory, highest first, excluding closed orders."""
    order_count = F.count("*")
    overdue_count = F.count_if("is_overdue")
    agg_exprs = alias_columns(
        order_count=order_count,
        overdue_count=overdue_count,
        overdue_pct=share(overdue_count, order_count),
    )
    return (
        orders.filter("order_status != 'Closed'")
        .groupBy("territory")
        .agg(*agg_exprs)
        .orderBy(F.desc("overdue_pct"))
    )
