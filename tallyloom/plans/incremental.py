"""Incrementally load submitted invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import timestamp_ntz_literal
from tallyloom.operators.joins import union_all
from tallyloom.operators.ranking import last_per_key
from tallyloom.plans.changes import (
    get_doctype_changes,
    invoice_select_exprs,
    is_valid_change,
)
from tallyloom.sources.scratch import materialize
from tallyloom.sources.versioned import UpsertTable
from tallyloom.warehouse.rules import is_submitted


class IncrementalInvoices:
    """An invoice table and a control table that tracks the high watermark of applied changes.

    Changes dated at or before the watermark are treated as loaded, even if they arrive later. For a
    feed with late-arriving data, use ``tallyloom.streaming.invoices.InvoiceReplica`` instead.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.invoices = UpsertTable(
            spark, f"{path}/invoices", ["invoice_id"], sorted_by="invoice_id"
        )
        self.marks = UpsertTable(spark, f"{path}/load_marks", ["table_name"])

    def initialise(self, raw_invoices: DataFrame) -> None:
        """Load submitted invoices from a snapshot and set the watermark. Existing tables are left unchanged."""
        if not self.invoices.exists():
            submitted = raw_invoices.filter(is_submitted(F.col))
            columns = (
                "name AS invoice_id",
                *invoice_select_exprs(),
                "modified",
                "false AS is_deleted",
            )
            self.invoices.upsert(submitted.selectExpr(*columns))
        if not self.marks.exists():
            self._advance_mark(self.invoices.read())

    def apply(self, change_log: DataFrame) -> None:
        """Upsert the latest change per invoice since the watermark, then advance the watermark.

        If a run fails between the two steps, the next run replays the changes idempotently. Invoices that
        were deleted or are no longer submitted are soft-deleted: they keep their values and get ``is_deleted``.
        """
        # A literal watermark allows predicate pushdown, so the scan skips files from earlier days.
        watermark = self.marks.read().first().mark
        changes = get_doctype_changes(change_log, "Sales Invoice").filter(
            is_valid_change()
        )
        new_changes = (
            changes.filter(F.col("modified") > timestamp_ntz_literal(watermark))
            if watermark
            else changes
        )
        is_active = ~F.col("is_delete") & is_submitted(F.col("after").getField)
        candidates = new_changes.withColumn(
            "is_deleted", ~is_active.eqNullSafe(True)
        ).selectExpr(
            "name AS invoice_id",
            *invoice_select_exprs("after."),
            "modified",
            "is_deleted",
            "change_id",
        )
        latest_changes = materialize(
            last_per_key(candidates, ["invoice_id"], ["modified", "change_id"]).drop(
                "change_id"
            )
        )
        if latest_changes.isEmpty():
            return
        deletes = latest_changes.filter("is_deleted").select(
            "invoice_id", "modified", "is_deleted"
        )
        soft_deleted = (
            self.invoices.matching(deletes)
            .drop("modified", "is_deleted")
            .join(deletes, "invoice_id")
        )
        self.invoices.upsert(
            union_all([latest_changes.filter("NOT is_deleted"), soft_deleted])
        )
        self._advance_mark(latest_changes)

    def _advance_mark(self, loaded_df: DataFrame) -> None:
        self.marks.upsert(
            loaded_df.selectExpr("'invoices' AS table_name", "max(modified) AS mark")
        )
