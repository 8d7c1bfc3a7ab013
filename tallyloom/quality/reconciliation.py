"""Reconciliation of document headers against their lines, and of deliveries against their invoices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import total, total_or_zero
from tallyloom.functions.columns import alias_columns
from tallyloom.operators.joins import union_all
from tallyloom.warehouse.rules import is_submitted

TOLERANCE = Decimal("0.01")


def reconcile_documents(
    headers: DataFrame, lines: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """List raw sales documents with no header, no lines, or a mismatch between header and line totals.

    Only submitted headers are checked against their lines. Lines with a null parent are grouped as one document.
    """
    line_totals = lines.groupBy(F.col("parent").alias("document_id")).agg(
        *alias_columns(line_total=total("base_net_amount"), line_count=F.count("*"))
    )
    header_totals = headers.select(
        *alias_columns(
            document_id="name",
            header_total="base_net_total",
            binding=is_submitted(F.col).eqNullSafe(True),
        )
    )
    metric_columns = ("header_total", "line_total", "line_count")
    documents = header_totals.join(line_totals, "document_id", "full").withColumns(
        {name: F.zeroifnull(name) for name in metric_columns}
    )
    submitted = F.col("binding")
    discrepancy = (
        F.when(submitted.isNull(), "NO_HEADER")
        .when(submitted & (F.col("line_count") == 0), "NO_LINES")
        .when(
            submitted & (F.expr("abs(header_total - line_total)") > tolerance),
            "TOTAL_DIFFERS",
        )
    )
    return documents.select(
        "document_id", discrepancy.alias("problem"), *metric_columns
    ).filter("problem IS NOT NULL")


def reconcile_deliveries(ledger: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """List the items on each delivery note whose billed and delivered quantities differ.

    Both quantities are net of returns. Lines without a delivery note, such as services, are excluded.
    """
    delivered = ledger.filter("voucher_type = 'Delivery Note'").selectExpr(
        "voucher_no AS delivery_note", "item_code", "-actual_qty AS delivered_qty"
    )
    billed = invoice_lines.selectExpr(
        "delivery_note", "item_code", "if(is_return, -abs(qty), qty) AS billed_qty"
    )
    delivery_lines = union_all([delivered, billed]).filter(
        "delivery_note != '' AND item_code IS NOT NULL"
    )
    totals = delivery_lines.groupBy("delivery_note", "item_code").agg(
        *alias_columns(
            delivered_qty=total_or_zero("delivered_qty"),
            billed_qty=total_or_zero("billed_qty"),
        )
    )
    discrepancy = (
        F.when(F.col("billed_qty") == 0, "NOT_BILLED")
        .when(F.col("delivered_qty") == 0, "NOT_DELIVERED")
        .otherwise("QTY_DIFFERS")
    )
    return totals.filter("delivered_qty != billed_qty").withColumn(
        "problem", discrepancy
    )
