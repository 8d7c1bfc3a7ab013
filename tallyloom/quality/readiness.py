"""Data quality checks for the five readiness snapshots. Each snapshot is validated in a single scan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import union_all
from tallyloom.quality import FAIL, PASS, WARNING
from tallyloom.warehouse import tables
from tallyloom.warehouse.readiness import (
    ITEM_STATUSES,
    PURCHASE_STATUSES,
    ROLE_CRITERIA,
    UNMATCHED_KEY,
)

_UNMATCHED_ITEM_CONDITION = f"item_key = {UNMATCHED_KEY} AND item_code IS NOT NULL"


def _mismatch_expr(flag: str, expected_expr: str) -> str:
    return f"{flag} IS DISTINCT FROM ({expected_expr})"


def _not_in_expr(column: str, allowed_values: tuple[str, ...]) -> str:
    return f"({column} IN {allowed_values}) IS NOT TRUE"


# SQL predicates that match invalid rows, keyed by snapshot and check name.
VIOLATION_CONDITIONS = {
    tables.SHORTAGES: {
        "null_id": "item_code IS NULL",
        "orphan_key": _UNMATCHED_ITEM_CONDITION,
        "flag_consistency": _mismatch_expr(
            "is_shortfall", "coalesce(current_qty, 0) <= 0"
        ),
    },
    tables.ORDER_READINESS: {
        "null_id": "order_id IS NULL",
        "orphan_key": f"customer_key = {UNMATCHED_KEY} AND customer IS NOT NULL",
        "flag_consistency": _mismatch_expr("is_overdue", "days_past_due > 0"),
    },
    tables.ITEM_READINESS: {
        "null_id": "item_code IS NULL",
        "valid_status": _not_in_expr("readiness_status", ITEM_STATUSES),
        "score_range": " OR ".join(
            f"{role}_readiness_score NOT BETWEEN 0 AND 100" for role in ROLE_CRITERIA
        ),
    },
    tables.WORK_ORDER_READINESS: {
        "null_id": "work_order_id IS NULL",
        "orphan_key": _UNMATCHED_ITEM_CONDITION,
        "flag_consistency": _mismatch_expr("is_overdue", "days_overdue > 0"),
    },
    tables.PURCHASE_READINESS: {
        "null_id": "po_id IS NULL",
        "orphan_key": _UNMATCHED_ITEM_CONDITION,
        "valid_status": _not_in_expr("fulfillment_status", PURCHASE_STATUSES),
        "flag_consistency": _mismatch_expr("is_overdue", "days_pending > 0"),
    },
}

# Not every business has manufacturing or purchasing, so these snapshots may be empty.
ALLOW_EMPTY_TABLES = (tables.WORK_ORDER_READINESS, tables.PURCHASE_READINESS)


def check_snapshot(name: str, snapshot_df: DataFrame) -> DataFrame:
    """Count a snapshot's rows and the violations of each of its checks.

    Unmatched keys only produce a warning, since they indicate a source data issue rather than a broken build.
    """
    violation_exprs = (
        f"count_if({condition}) AS {check_name}"
        for check_name, condition in VIOLATION_CONDITIONS[name].items()
    )
    counts = snapshot_df.selectExpr("count(*) AS row_count", *violation_exprs).unpivot(
        [], None, "check_name", "found"
    )
    check_name = F.col("check_name")
    is_zero = F.col("found") == 0
    status = (
        F.when(
            check_name == "row_count",
            F.when(is_zero, PASS if name in ALLOW_EMPTY_TABLES else FAIL).otherwise(
                PASS
            ),
        )
        .when(is_zero, PASS)
        .when(check_name == "orphan_key", WARNING)
        .otherwise(FAIL)
    )
    return counts.select(
        F.lit(name.removeprefix("fact_")).alias("fact"), "*", status.alias("status")
    )


def validate_readiness(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``check_snapshot`` on each of the given snapshots."""
    return union_all(check_snapshot(name, df) for name, df in snapshots.items())
