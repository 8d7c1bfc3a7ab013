"""Reports on the work order readiness snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import rounded_ratio
from tallyloom.functions.columns import alias_columns
from tallyloom.operators.subtotals import rollup_subtotals

_ACTIVE_CONDITION = "production_status IN ('Not Started', 'In Progress')"
_NEEDS_JOB_CARDS_CONDITION = "NOT has_job_cards AND production_status != 'Completed'"
_ACTIVE_OVERDUE_CONDITION = f"is_overdue AND {_ACTIVE_CONDITION}"


def work_order_completion(work_orders: DataFrame) -> DataFrame:
    """Summarise average completion and missing job cards by production status, with an ``All`` total row."""
    avg_completion = rounded_ratio(F.sum("completion_pct"), F.count("completion_pct"))
    aggs = [
        *alias_columns(
            wo_count=F.count("work_order_id"), avg_completion=avg_completion
        ),
        *_missing_job_card_aggs(),
    ]
    return (
        rollup_subtotals(work_orders, ["production_status"], aggs)
        .drop("depth")
        .fillna("All", "production_status")
    )


def missing_job_card_summary(work_orders: DataFrame) -> DataFrame:
    """Count the work orders without job cards, and how many of those are overdue or active."""
    return work_orders.agg(
        F.lit("Work Orders Missing Job Cards").alias("report"),
        *_missing_job_card_aggs(),
    )


def work_orders_missing_job_cards(work_orders: DataFrame) -> DataFrame:
    """Return unfinished work orders with no job cards to track labour, earliest planned end date first."""
    plan_cols = ("planned_qty", "produced_qty", "planned_end_date")
    return _list_by_planned_end_date(
        work_orders.filter(_NEEDS_JOB_CARDS_CONDITION), *plan_cols, "job_card_count"
    )


def overdue_work_orders(work_orders: DataFrame) -> DataFrame:
    """Return active work orders past their planned end date, most overdue first."""
    return _list_by_planned_end_date(
        work_orders.filter(_ACTIVE_OVERDUE_CONDITION),
        "planned_end_date",
        "days_overdue",
        "completion_pct",
    )


def work_orders_needing_attention(work_orders: DataFrame) -> DataFrame:
    """Return work orders that need job cards or are active and overdue, flagged by issue, earliest due first."""
    plan_cols = ("planned_qty", "produced_qty", "planned_end_date", "production_status")
    flag_exprs = (
        f"{_NEEDS_JOB_CARDS_CONDITION} AS needs_job_cards",
        f"{_ACTIVE_OVERDUE_CONDITION} AS running_late",
    )
    flagged_orders = work_orders.filter(
        f"({_NEEDS_JOB_CARDS_CONDITION}) OR ({_ACTIVE_OVERDUE_CONDITION})"
    )
    return _list_by_planned_end_date(
        flagged_orders, *plan_cols, *flag_exprs, "days_overdue", "completion_pct"
    )


def _list_by_planned_end_date(work_orders: DataFrame, *columns: str) -> DataFrame:
    report_df = work_orders.selectExpr("work_order_id", "item_code", *columns)
    return report_df.orderBy(F.asc_nulls_last("planned_end_date"), "work_order_id")


def _missing_job_card_aggs() -> list[Column]:
    missing_job_cards = ~F.col("has_job_cards")
    return alias_columns(
        missing_job_cards=F.count_if(missing_job_cards),
        missing_overdue=F.count_if(missing_job_cards & F.col("is_overdue")),
        missing_active=F.count_if(missing_job_cards & F.expr(_ACTIVE_CONDITION)),
    )
