"""Reports on the purchase readiness snapshot and on material requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import count_or_null, rounded_ratio, share, total
from tallyloom.functions.columns import alias_columns

LONG_PENDING_DAYS = 7

_RECEIPT_COLUMNS = {
    "fully_received": "Fully Received",
    "partially_received": "Partially Received",
    "not_received": "Not Received",
}


def overdue_purchase_summary(lines: DataFrame) -> DataFrame:
    """Summarise overdue purchases: line and order counts, pending quantity and days pending."""
    return lines.agg(F.lit("Overdue Purchase Orders").alias("report"), *_overdue_aggs())


def purchase_fulfillment_summary(lines: DataFrame) -> DataFrame:
    """Summarise receipt status, excluding lines whose fulfillment status is overdue or unknown."""
    return lines.agg(
        F.lit("PO Fulfillment Status").alias("report"), *_fulfillment_aggs()
    )


def purchase_summary(lines: DataFrame) -> DataFrame:
    """Compute the overdue and fulfillment summaries in a single pass."""
    return lines.agg(*_overdue_aggs(), *_fulfillment_aggs())


def overdue_receipts(lines: DataFrame, days: int = LONG_PENDING_DAYS) -> DataFrame:
    """Return overdue purchase lines, most overdue first; ``long_pending`` flags those more than ``days`` late."""
    line_cols = ("po_id", "line_no", "supplier", "item_code", "item_name")
    delay_cols = (
        "po_expected_delivery_date",
        "days_pending",
        (F.col("days_pending") > days).alias("long_pending"),
    )
    overdue_lines = lines.filter("is_overdue").select(
        *line_cols, "pending_qty", *delay_cols
    )
    return overdue_lines.orderBy(F.desc("days_pending"), "po_id", "line_no")


def long_pending_receipts(lines: DataFrame, days: int = LONG_PENDING_DAYS) -> DataFrame:
    """Return purchase lines that are more than ``days`` late, most overdue first."""
    return overdue_receipts(lines, days).filter("long_pending").drop("long_pending")


def supplier_fulfillment(lines: DataFrame) -> DataFrame:
    """Count each supplier's purchase lines by receipt status. Zero counts are returned as null."""
    count_aggs = alias_columns(po_lines=F.count("*"), **_receipt_counts(count_or_null))
    return (
        lines.groupBy("supplier").agg(*count_aggs).orderBy(F.asc_nulls_last("supplier"))
    )


def open_material_requests(lines: DataFrame) -> DataFrame:
    """Summarise quantities requested but not yet ordered, by item, warehouse and request type."""
    open_lines = lines.selectExpr(
        "*", "zeroifnull(qty) - zeroifnull(ordered_qty) AS unordered"
    ).filter("unordered > 0")
    aggs = alias_columns(
        open_qty=total("unordered"),
        request_count=F.count_distinct("material_request_id"),
        earliest_expected_date=F.min("expected_date"),
    )
    return open_lines.groupBy("item_code", "warehouse", "material_request_type").agg(
        *aggs
    )


def _receipt_counts(count_fn: Callable[[Column], Column]) -> dict[str, Column]:
    return {
        name: count_fn(F.col("receipt_status") == status)
        for name, status in _RECEIPT_COLUMNS.items()
    }


def _overdue_aggs() -> list[Column]:
    is_overdue = F.col("is_overdue")
    days_overdue = F.when(is_overdue, F.col("days_pending"))
    return alias_columns(
        po_lines_overdue=F.count_if(is_overdue),
        distinct_pos_overdue=F.count_distinct(F.when(is_overdue, F.col("po_id"))),
        total_pending_qty=total("pending_qty", is_overdue),
        avg_days_pending=rounded_ratio(F.sum(days_overdue), F.count(days_overdue)),
        max_days_pending=F.max(days_overdue),
    )


def _fulfillment_aggs() -> list[Column]:
    is_on_track = ~F.col("fulfillment_status").isin("OVERDUE", "UNKNOWN")
    counts = _receipt_counts(lambda has_status: F.count_if(is_on_track & has_status))
    return alias_columns(
        **counts,
        pct_fulfilled=share(
            F.nullifzero(counts["fully_received"]), F.count_if(is_on_track)
        ),
    )
