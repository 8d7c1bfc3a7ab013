"""Load jobs that run on the export at ``source``.

Each job writes under ``target`` and returns its output or a summary of it. If ``target`` is omitted,
it writes to a new folder under the cluster's shared checkpoint directory, which is useful for trial runs.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tallyloom.operators.joins import lookup_join
from tallyloom.plans import history, summaries
from tallyloom.plans.build import build_mart
from tallyloom.plans.incremental import IncrementalInvoices
from tallyloom.plans.publish import publish_restricted
from tallyloom.plans.refresh import full_refresh
from tallyloom.plans.stage import compute_control_totals, write_staging
from tallyloom.quality.load import item_match_summary
from tallyloom.sources.export import CHANGE_LOG, ExportSource
from tallyloom.sources.folder import TableFolder
from tallyloom.sources.scratch import resolve_output_folder
from tallyloom.warehouse import tables
from tallyloom.warehouse.rules import (
    manufacturing_procurement_rules,
    sales_inventory_rules,
)
from tallyloom.warehouse.staging import ExportStaging
from tallyloom.warehouse.storage import DEFAULT_AS_OF, WarehouseFolders, open_mart


def warehouse_full_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Extract, stage, build and validate the whole warehouse; return the size of each mart table."""
    result = full_refresh(
        ExportSource(spark, source), resolve_output_folder(spark, target), as_of
    )
    return item_match_summary(result.mart)


def stage_sales_inventory(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the nine sales and inventory staging tables; return their control totals."""
    return _stage_tables(spark, source, target, sales_inventory_rules())


def stage_making_buying(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the eight manufacturing and procurement staging tables; return their control totals."""
    return _stage_tables(spark, source, target, manufacturing_procurement_rules())


def build_dim_customer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the dimension of active external customers."""
    return _build(spark, source, target, tables.DIM_CUSTOMER)


def build_dim_item(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the product dimension."""
    return _build(spark, source, target, tables.DIM_ITEM)


def build_dim_item_attribute(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the dimension of colours, sizes and other item attributes."""
    return _build(spark, source, target, tables.DIM_ITEM_ATTRIBUTE).drop(
        "assignment_id"
    )


def build_dim_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the dimension of leaf warehouses."""
    return _build(spark, source, target, tables.DIM_WAREHOUSE)


def build_fact_sales_order_line(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the order line fact; return its keys, header fields and amounts."""
    key_cols = (
        "customer_key",
        "item_key",
        "warehouse_key",
        "order_date_id",
        "delivery_date_id",
    )
    header_cols = (
        "order_date",
        "expected_delivery_date",
        "status",
        "company",
        "territory",
    )
    amount_cols = (
        "qty",
        "net_amount",
        "amount",
        "discount_percentage",
        "gross_amount",
        "unit_price",
    )
    fact = _build(spark, source, target, tables.ORDER_LINES)
    return fact.selectExpr(
        "fact_key", "item_id", "order_id", *key_cols, *header_cols, *amount_cols
    )


def build_fact_sales_invoice_line(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the invoice line fact; return its keys, header fields and amounts."""
    key_cols = (
        "customer_key",
        "item_key",
        "warehouse_key",
        "invoice_date_id",
        "due_date_id",
    )
    header_cols = (
        "invoice_date",
        "payment_due_date",
        "is_return",
        "company",
        "territory",
    )
    amount_cols = (
        "qty",
        "net_amount",
        "amount",
        "discount_percentage",
        "gross_amount",
        "unit_price",
        "signed_net_amount",
    )
    fact = _build(spark, source, target, tables.INVOICE_LINES)
    return fact.selectExpr(
        "fact_key", "item_id", "invoice_id", *key_cols, *header_cols, *amount_cols
    )


def build_fact_stock_movement(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the stock movement fact; return its keys, voucher fields and measures."""
    key_cols = ("item_key", "warehouse_key", "date_id")
    voucher_cols = (
        "transaction_date",
        "voucher_type",
        "voucher_no",
        "company",
        "project",
        "batch_no",
        "fiscal_year",
    )
    rate_cols = ("incoming_rate", "outgoing_rate", "valuation_rate")
    measure_cols = (
        "actual_qty",
        "qty_after_transaction",
        *rate_cols,
        "stock_value",
        "stock_value_difference",
    )
    fact = _build(spark, source, target, tables.MOVEMENTS)
    return fact.selectExpr(
        "fact_key", "entry_id", *key_cols, *voucher_cols, *measure_cols, "movement_type"
    )


def build_fact_material_shortage(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the stock balance snapshot; return each position with its stock status."""
    position_cols = (
        "item_key",
        "warehouse_key",
        "item_code",
        "item_name",
        "item_group",
        "warehouse",
    )
    balance_cols = (
        "current_qty",
        "is_shortfall",
        "stock_status",
        "last_stock_movement_date",
    )
    fact = _build(spark, source, target, tables.SHORTAGES)
    return fact.selectExpr(
        *position_cols, *balance_cols, "is_sales", "is_purchase", "brand"
    )


def build_fact_sales_order_readiness(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the sales order snapshot; return each order's fulfillment status and totals."""
    order_cols = ("fact_key", "order_id", "customer_key", "customer", "customer_name")
    delivery_cols = ("expected_delivery_date", "delivery_date_id", "order_status")
    fulfillment_cols = (
        "fulfillment_status",
        "is_overdue",
        "days_past_due",
        "days_until_due",
    )
    total_cols = ("qty_ordered", "line_count", "net_total", "grand_total")
    fact = _build(spark, source, target, tables.ORDER_READINESS, as_of)
    return fact.selectExpr(
        *order_cols,
        *delivery_cols,
        *fulfillment_cols,
        *total_cols,
        "company",
        "territory",
    )


def build_fact_item_master_readiness(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the item master data snapshot; return each item's flags, scores and readiness status."""
    completeness_cols = (
        "has_item_group",
        "has_brand",
        "has_weight",
        "has_stock_uom",
        "has_purchase_uom",
    )
    item_type_cols = ("is_sales_item", "is_stock_item", "is_purchase_item")
    usage_cols = ("has_recent_sales_activity", "has_active_bom", "bom_status")
    score_cols = (
        "sales_readiness_score",
        "stock_readiness_score",
        "purchase_readiness_score",
    )
    fact = _build(spark, source, target, tables.ITEM_READINESS)
    return fact.selectExpr(
        "item_key",
        "item_code",
        *completeness_cols,
        *item_type_cols,
        *usage_cols,
        *score_cols,
        "readiness_status",
    )


def build_fact_work_order_readiness(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the work order snapshot; return each order's plan, progress and readiness."""
    order_cols = (
        "fact_key",
        "work_order_id",
        "item_key",
        "item_code",
        "bom_no",
        "status",
    )
    plan_cols = (
        "planned_qty",
        "produced_qty",
        "planned_start_date",
        "planned_end_date",
        "actual_start_date",
    )
    progress_cols = (
        "completion_pct",
        "production_status",
        "is_overdue",
        "days_overdue",
    )
    readiness_cols = ("job_card_count", "material_item_count", "readiness_flag")
    fact = _build(spark, source, target, tables.WORK_ORDER_READINESS, as_of)
    return fact.selectExpr(
        *order_cols, *plan_cols, *progress_cols, *readiness_cols, "company"
    )


def build_fact_purchase_readiness(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the purchase line snapshot; return each line's outstanding quantity and fulfillment status."""
    line_cols = (
        "po_id",
        "line_no",
        "item_key",
        "warehouse_key",
        "supplier",
        "item_code",
        "warehouse",
    )
    receipt_cols = ("ordered_qty", "received_qty", "pending_qty", "receipt_status")
    fulfillment_cols = (
        "is_overdue",
        "days_pending",
        "days_until_due",
        "fulfillment_status",
    )
    return _build(spark, source, target, tables.PURCHASE_READINESS, as_of).selectExpr(
        *line_cols, *receipt_cols, *fulfillment_cols
    )


def incremental_invoice_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert CDC changes into the stored invoices, running the initial load first if needed."""
    export = ExportSource(spark, source)
    table = IncrementalInvoices(spark, resolve_output_folder(spark, target))
    table.initialise(ExportStaging(export).raw("sales_invoice"))
    table.apply(export.file(CHANGE_LOG))
    return table.invoices.read()


def customer_history_scd2(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge CDC changes into the stored customer history; return its validity periods."""
    export = ExportSource(spark, source)
    customer_history = history.CustomerHistory(
        spark, resolve_output_folder(spark, target)
    )
    customer_history.initialise(ExportStaging(export).raw("customer"))
    customer_history.merge(export.file(CHANGE_LOG))
    return customer_history.periods()


def invoice_changes_as_of_customer(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each invoice change with its customer's point-in-time group, territory and credit limit."""
    export = ExportSource(spark, source)
    return history.join_customer_as_of(
        export.file(CHANGE_LOG), ExportStaging(export).raw("customer")
    )


def aggregate_sales_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write monthly and quarterly sales aggregates per territory."""
    invoices = open_mart(spark, source).dated(tables.INVOICE_LINES, per_document=True)
    return summaries.write_sales_summary(
        invoices, TableFolder(spark, resolve_output_folder(spark, target))
    )


def refresh_stock_aggregates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Overwrite the monthly stock summary partitions whose entries have changed since the last write.

    If the summary does not exist, it is first loaded from the entries created before ``since``.
    """
    mart = open_mart(spark, source)
    folder = TableFolder(spark, resolve_output_folder(spark, target))
    entries = mart.staging.read("stg_stock_ledger").filter(
        mart.calendar.covers("posting_date")
    )
    items = mart.items("item_group")
    summary = summaries.StockSummary(folder)
    if not summary.exists():
        summary.load(entries, items, since)
    summary.refresh(entries, items)
    return summary.read()


def territory_restricted_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    territories: Collection[str] = ("North", "West"),
) -> DataFrame:
    """Publish the sales mart for ``territories`` without sensitive columns; return its invoice lines."""
    output_folder = TableFolder(spark, resolve_output_folder(spark, target))
    publish_restricted(open_mart(spark, source), output_folder, territories)
    customer_cols = ("customer_id", "customer_name", "territory")
    lines = (
        output_folder.read(tables.INVOICE_LINES)
        .withColumnRenamed("customer", "customer_id")
        .drop("territory")
    )
    enriched_lines = lookup_join(
        lines,
        output_folder.read(tables.DIM_CUSTOMER).select(*customer_cols),
        "customer_id",
        "inner",
    )
    return enriched_lines.select(
        "item_id", "invoice_id", "invoice_date", *customer_cols, "signed_net_amount"
    )


def _get_warehouse_folders(spark: SparkSession, target: str | None) -> WarehouseFolders:
    return WarehouseFolders(spark, resolve_output_folder(spark, target))


def _stage_tables(
    spark: SparkSession, source: str, target: str | None, table_names: Collection[str]
) -> DataFrame:
    stored_staging = write_staging(
        ExportStaging(ExportSource(spark, source)),
        _get_warehouse_folders(spark, target).staging,
        table_names,
    )
    return compute_control_totals(stored_staging, table_names)


def _build(
    spark: SparkSession,
    source: str,
    target: str | None,
    name: str,
    as_of: date | None = None,
) -> DataFrame:
    mart = open_mart(spark, source, as_of)
    stored_mart = build_mart(
        mart.staging,
        _get_warehouse_folders(spark, target).mart,
        mart.as_of,
        names=[name],
        calendar=mart.calendar,
    )
    return stored_mart.table(name).drop(tables.LOAD_TIME_COL)
