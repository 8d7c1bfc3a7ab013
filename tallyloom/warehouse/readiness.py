"""Builders for the five readiness snapshots, which track shortages, delays and incomplete data as of a date.

The as-of date is always passed in, so snapshots are reproducible and testable. The mart adds the surrogate keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import PERCENTAGE, TOTAL, rounded_ratio, total
from tallyloom.functions.columns import alias_columns
from tallyloom.functions.dates import DEFAULT_CALENDAR, Period, days_before
from tallyloom.operators.joins import lookup_join
from tallyloom.warehouse.positions import get_latest_entries, stock_status

UNMATCHED_KEY = -1
DUE_SOON_DAYS = 7

ITEM_STATUSES = ("COMPLETE", "INCOMPLETE")
PURCHASE_STATUSES = (
    "RECEIVED",
    "OVERDUE",
    "PARTIALLY_RECEIVED",
    "PENDING_RECEIPT",
    "UNKNOWN",
)
TERMINAL_PURCHASE_STATUSES = ("Cancelled", "Closed")

# Completeness criteria for each item role. A role's score is the percentage of its criteria that the item meets.
ROLE_CRITERIA = {
    "sales": ("has_item_group", "has_brand", "has_stock_uom", "is_stock_item"),
    "stock": ("has_stock_uom", "has_weight", "has_active_bom"),
    "purchase": ("has_purchase_uom",),
}

# Conditions that make an item incomplete for a role. Unlike the scores, they allow empty strings and a missing weight.
ROLE_BLOCKERS = {
    "sales": "item_group IS NULL OR brand IS NULL",
    "stock": "stock_uom IS NULL OR NOT has_active_bom",
    "purchase": "purchase_uom IS NULL",
}


def fact_material_shortage(ledger: DataFrame, items: DataFrame) -> DataFrame:
    """Return the latest balance of each stock item in each warehouse where it has ledger entries.

    ``items`` must have one row per ``item_code``; all its columns are included in the result.
    """
    latest_df = get_latest_entries(
        ledger, "posting_date", ["qty_after_transaction"]
    ).selectExpr(
        "item_code",
        "warehouse",
        "qty_after_transaction AS current_qty",
        "posting_date AS last_stock_movement_date",
    )
    status_columns = {
        "is_shortfall": F.zeroifnull("current_qty") <= 0,
        "stock_status": stock_status("current_qty"),
    }
    return lookup_join(
        latest_df.withColumns(status_columns),
        items.filter("is_stock"),
        "item_code",
        "inner",
    )


def fact_sales_order_readiness(
    orders: DataFrame,
    lines: DataFrame,
    as_of: date,
    calendar: Period = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return the totals and fulfillment status of each order that has lines.

    ``is_overdue`` depends only on the expected delivery date, so a closed order can be overdue. An order
    without an expected delivery date is treated as due today.
    """
    totals_df = lines.groupBy("order_id").agg(
        *alias_columns(qty_ordered=total("qty"), line_count=F.count("*"))
    )
    headers = orders.filter("status != 'Draft'").selectExpr(
        "order_id",
        "customer",
        "customer_name",
        "company",
        "territory",
        "status AS order_status",
        "net_total",
        "grand_total",
        "transaction_date AS order_date",
        "posting_date AS order_posted_date",
        "delivery_date AS expected_delivery_date",
    )
    days_late = F.zeroifnull(days_before(as_of, "expected_delivery_date"))
    fulfillment_status = (
        F.when(F.col("order_status") == "Closed", "Closed")
        .when(days_late > 0, "Overdue")
        .when(days_late == 0, "Due Today")
        .when(days_late >= -DUE_SOON_DAYS, "Due This Week")
        .otherwise("Pending")
    )
    return headers.join(totals_df, "order_id").withColumns(
        {
            "delivery_date_id": calendar.date_id("expected_delivery_date").otherwise(
                UNMATCHED_KEY
            ),
            "fulfillment_status": fulfillment_status,
            "is_overdue": days_late > 0,
            "days_past_due": _clamp_to_zero(days_late),
            "days_until_due": _clamp_to_zero(-days_late),
        }
    )


def fact_item_master_readiness(items: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return completeness flags, a score per role and a readiness status for each item.

    ``items`` must include ``has_active_bom``. Any staged order line counts as sales activity, regardless of age.
    """
    ordered_items_df = (
        order_lines.select("item_code")
        .distinct()
        .withColumn("was_ordered", F.lit(True))
    )
    flagged_df = lookup_join(items, ordered_items_df, "item_code").selectExpr(
        "*",
        *(
            f"({name} != '') IS TRUE AS has_{name}"
            for name in ("item_group", "brand", "stock_uom", "purchase_uom")
        ),
        "(weight_per_unit > 0) IS TRUE AS has_weight",
        *(f"is_{role} IS TRUE AS is_{role}_item" for role in ROLE_CRITERIA),
        "was_ordered IS TRUE AS has_recent_sales_activity",
    )
    is_incomplete = F.expr(
        " OR ".join(
            f"(is_{role}_item AND ({blocker}))"
            for role, blocker in ROLE_BLOCKERS.items()
        )
    )
    bom_status = (
        F.when(F.col("has_active_bom"), "Has BOM")
        .when(F.col("is_stock_item"), "No BOM")
        .otherwise("N/A")
    )
    scored_df = flagged_df.withColumns(
        {
            "bom_status": bom_status,
            **{f"{role}_readiness_score": _role_score(role) for role in ROLE_CRITERIA},
            "readiness_status": F.when(is_incomplete, "INCOMPLETE").otherwise(
                "COMPLETE"
            ),
        }
    )
    return scored_df.drop(
        "was_ordered",
        "weight_per_unit",
        "weight_uom",
        "stock_uom",
        "purchase_uom",
        "variant_of",
    )


def fact_work_order_readiness(work_orders: DataFrame, as_of: date) -> DataFrame:
    """Return the progress, overdue status and job card coverage of each work order.

    ``work_orders`` must include ``job_card_count`` and ``material_item_count``. Completion is not capped at
    100%, and a stopped order past its planned end date is overdue.
    """
    status = F.col("status")
    days_late = days_before(as_of, "planned_end_date")
    is_completed = status == "Completed"
    has_job_cards = F.col("job_card_count") > 0
    is_overdue = (days_late > 0) & ~is_completed
    production_status = (
        F.when(is_completed, "Completed")
        .when(F.isnull("actual_start_date"), "Not Started")
        .when(status.isin("In Process", "Submitted"), "In Progress")
        .otherwise("Other")
    )
    readiness_flag = (
        F.when(is_open_work_order(status) & ~has_job_cards, "MISSING_JOB_CARDS")
        .when(is_overdue, "OVERDUE")
        .when(is_completed, "COMPLETED")
        .when(status == "Stopped", "STOPPED")
        .otherwise("IN_PROGRESS")
    )
    orders = work_orders.drop("creation", "modified").withColumnRenamed(
        "qty", "planned_qty"
    )
    return orders.withColumns(
        {
            "completion_pct": rounded_ratio(F.col("produced_qty") * 100, "planned_qty"),
            "production_status": production_status,
            "is_overdue": is_overdue.eqNullSafe(True),
            "days_overdue": F.when(is_overdue, days_late).otherwise(0),
            "has_job_cards": has_job_cards,
            "readiness_flag": readiness_flag,
        }
    )


def fact_purchase_readiness(lines: DataFrame, as_of: date) -> DataFrame:
    """Return the outstanding quantity and overdue status of each line on an open purchase order.

    ``lines`` must include the header's ``po_status`` and ``po_expected_delivery_date``, the fallback for
    lines without a delivery date. ``pending_qty`` is negative after an over-receipt.
    """
    open_lines_df = lines.filter(~F.col("po_status").isin(*TERMINAL_PURCHASE_STATUSES))
    renamed_df = open_lines_df.withColumnsRenamed(
        {"qty": "ordered_qty", "expected_delivery_date": "schedule_date"}
    )
    received_qty = F.zeroifnull("received_qty")
    days_late = days_before(
        as_of, F.coalesce("schedule_date", "po_expected_delivery_date")
    )
    is_unreceived = received_qty == 0
    is_outstanding = received_qty < F.col("ordered_qty")
    is_overdue = is_outstanding & (days_late > 0)
    receipt_status = (
        F.when(is_unreceived, "Not Received")
        .when(is_outstanding, "Partially Received")
        .when(~is_outstanding, "Fully Received")
        .otherwise("Unknown")
    )
    fulfillment_status = (
        F.when(~is_outstanding, "RECEIVED")
        .when(is_overdue, "OVERDUE")
        .when(is_outstanding & (received_qty > 0), "PARTIALLY_RECEIVED")
        .when(is_unreceived, "PENDING_RECEIPT")
        .otherwise("UNKNOWN")
    )
    return renamed_df.withColumns(
        {
            "received_qty": received_qty,
            "pending_qty": (F.zeroifnull("ordered_qty") - received_qty).cast(TOTAL),
            "receipt_status": receipt_status,
            "is_overdue": is_overdue.eqNullSafe(True),
            "days_pending": F.when(is_overdue, days_late).otherwise(0),
            "days_until_due": F.when(is_overdue, 0)
            .when(is_outstanding, -days_late)
            .otherwise(0),
            "fulfillment_status": fulfillment_status,
        }
    )


def is_open_work_order(status: Column) -> Column:
    """Check whether a work order in this status still needs labour and materials."""
    return status.isin("Not Started", "In Process")


def _clamp_to_zero(days: Column) -> Column:
    return F.greatest(days, F.lit(0))


def _role_score(role: str) -> Column:
    criteria = ROLE_CRITERIA[role]
    met_count_expr = " + ".join(f"int({flag})" for flag in criteria)
    return F.expr(
        f"if(is_{role}_item, 100.0 * ({met_count_expr}) / {len(criteria)}, 0)"
    ).cast(PERCENTAGE)
