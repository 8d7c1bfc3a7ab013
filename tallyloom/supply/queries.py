"""Entry points that run the item, production and purchasing reports on the export or warehouse at ``path``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.supply import items, planning, production, purchasing
from tallyloom.warehouse.staging import Staging
from tallyloom.warehouse.storage import open_mart, open_staging
from tallyloom.warehouse.tables import (
    ITEM_READINESS,
    PURCHASE_READINESS,
    WORK_ORDER_READINESS,
)


def item_completeness_summary(spark: SparkSession, path: str) -> DataFrame:
    """Summarise item master completeness and count the items without a bill of materials."""
    return items.item_completeness_summary(open_mart(spark, path).rows(ITEM_READINESS))


def active_item_completeness(spark: SparkSession, path: str) -> DataFrame:
    """Summarise master data completeness for sales or stock items."""
    return items.active_item_completeness(open_mart(spark, path).rows(ITEM_READINESS))


def missing_bom_summary(spark: SparkSession, path: str) -> DataFrame:
    """Count the stocked or ordered items that have no active bill of materials."""
    return items.missing_bom_summary(open_mart(spark, path).rows(ITEM_READINESS))


def incomplete_items(spark: SparkSession, path: str) -> DataFrame:
    """List the items whose incomplete master data blocks selling, stocking or purchasing."""
    return items.incomplete_items(open_mart(spark, path).rows(ITEM_READINESS))


def sold_items_missing_brand(spark: SparkSession, path: str) -> DataFrame:
    """List the sales items that have been ordered but have no brand."""
    return items.sold_items_missing_brand(open_mart(spark, path).rows(ITEM_READINESS))


def item_master_worklist(spark: SparkSession, path: str) -> DataFrame:
    """List the items that have incomplete master data or are sold without a brand."""
    return items.item_master_worklist(open_mart(spark, path).rows(ITEM_READINESS))


def variant_families(spark: SparkSession, path: str) -> DataFrame:
    """Resolve each item variant to its root template."""
    return items.variant_families(open_staging(spark, path).raw("item"))


def work_order_completion(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """Summarise work order completion, missing job cards and delays by production status."""
    return production.work_order_completion(
        open_mart(spark, path, as_of).rows(WORK_ORDER_READINESS)
    )


def missing_job_card_summary(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """Count the work orders that have no job cards."""
    return production.missing_job_card_summary(
        open_mart(spark, path, as_of).rows(WORK_ORDER_READINESS)
    )


def work_orders_missing_job_cards(spark: SparkSession, path: str) -> DataFrame:
    """List the unfinished work orders that have no job cards."""
    return production.work_orders_missing_job_cards(
        open_mart(spark, path).rows(WORK_ORDER_READINESS)
    )


def overdue_work_orders(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """List the active work orders that are past their planned end date."""
    return production.overdue_work_orders(
        open_mart(spark, path, as_of).rows(WORK_ORDER_READINESS)
    )


def work_orders_needing_attention(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """List the unfinished work orders that have no job cards or are past their planned end date."""
    return production.work_orders_needing_attention(
        open_mart(spark, path, as_of).rows(WORK_ORDER_READINESS)
    )


def overdue_purchase_summary(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """Summarise the overdue purchase lines."""
    return purchasing.overdue_purchase_summary(
        open_mart(spark, path, as_of).rows(PURCHASE_READINESS)
    )


def purchase_fulfillment_summary(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """Summarise the receipt status of purchase lines that are not overdue."""
    return purchasing.purchase_fulfillment_summary(
        open_mart(spark, path, as_of).rows(PURCHASE_READINESS)
    )


def purchase_summary(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """Summarise overdue purchase lines and the receipt status of the remaining lines."""
    return purchasing.purchase_summary(
        open_mart(spark, path, as_of).rows(PURCHASE_READINESS)
    )


def overdue_receipts(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """List the overdue purchase lines, flagging those more than a week late."""
    return purchasing.overdue_receipts(
        open_mart(spark, path, as_of).rows(PURCHASE_READINESS)
    )


def long_pending_receipts(
    spark: SparkSession,
    path: str,
    as_of: date | None = None,
    days: int = purchasing.LONG_PENDING_DAYS,
) -> DataFrame:
    """List the purchase lines that are more than ``days`` late."""
    return purchasing.long_pending_receipts(
        open_mart(spark, path, as_of).rows(PURCHASE_READINESS), days
    )


def supplier_fulfillment(spark: SparkSession, path: str) -> DataFrame:
    """Count each supplier's purchase lines by receipt status."""
    return purchasing.supplier_fulfillment(
        open_mart(spark, path).rows(PURCHASE_READINESS)
    )


def open_material_requests(spark: SparkSession, path: str) -> DataFrame:
    """Summarise quantities requested but not yet ordered, by item, warehouse and request type."""
    lines = open_staging(spark, path).lines_with_header(
        "stg_material_request_item",
        material_request_type="material_request_type",
        expected_date="expected_date",
    )
    return purchasing.open_material_requests(lines)


def supply_demand_gap(spark: SparkSession, path: str) -> DataFrame:
    """Net stock and open purchases against open sales orders and production demand to find shortages."""
    mart = open_mart(spark, path)
    staging = mart.staging
    orders = staging.whatever_owner("stg_sales_order")
    return planning.supply_demand_gap(
        planning.stock_on_hand(staging.read("stg_stock_ledger")),
        planning.incoming_purchases(mart.rows(PURCHASE_READINESS)),
        planning.undelivered_sales(
            staging.whatever_owner("stg_sales_order_item"), orders
        ),
        _read_material_requirements(staging),
    )


def work_order_material_cover(spark: SparkSession, path: str) -> DataFrame:
    """Allocate current stock to open work orders, earliest planned start first, to show which are blocked."""
    staging = open_staging(spark, path)
    return planning.allocate_material_stock(
        _read_material_requirements(staging),
        planning.stock_on_hand(staging.read("stg_stock_ledger")),
    )


def _read_material_requirements(staging: Staging) -> DataFrame:
    header_cols = {"status": "status", "planned_start_date": "planned_start_date"}
    return planning.get_material_requirements(
        staging.lines_with_header("stg_work_order_item", **header_cols)
    )
