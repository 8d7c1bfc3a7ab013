"""Material planning: netting supply against demand, and allocating stock to work orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import TOTAL, total, total_or_zero
from tallyloom.operators.joins import lookup_join, union_all
from tallyloom.operators.split_window import BucketedWindow
from tallyloom.warehouse.positions import get_latest_entries
from tallyloom.warehouse.readiness import is_open_work_order

UNDELIVERED_ORDER_STATUSES = ("To Deliver", "To Deliver and Bill")


def stock_on_hand(ledger: DataFrame) -> DataFrame:
    """Return the latest balance per item and warehouse, as ``item_code`` and ``qty``."""
    latest_entries = get_latest_entries(
        ledger, "posting_date", ["qty_after_transaction"]
    )
    return latest_entries.selectExpr("item_code", "qty_after_transaction AS qty")


def incoming_purchases(purchase_lines: DataFrame) -> DataFrame:
    """Return the pending quantity of each open line in the purchase snapshot, as ``item_code`` and ``qty``."""
    return purchase_lines.filter("pending_qty > 0").selectExpr(
        "item_code", "pending_qty AS qty"
    )


def undelivered_sales(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the lines of sales orders awaiting delivery."""
    undelivered_orders = orders.filter(
        F.col("status").isin(*UNDELIVERED_ORDER_STATUSES)
    ).select("order_id")
    return lookup_join(order_lines, undelivered_orders, "order_id", "left_semi")


def get_material_requirements(materials: DataFrame) -> DataFrame:
    """Return the materials still required by open work orders, with the unconsumed quantity as ``qty``."""
    requirements = materials.selectExpr(
        "*", "zeroifnull(required_qty) - zeroifnull(consumed_qty) AS qty"
    )
    return requirements.filter(is_open_work_order(F.col("status"))).filter(
        "qty > 0 AND item_code IS NOT NULL"
    )


def supply_demand_gap(
    on_hand: DataFrame,
    on_order: DataFrame,
    sales_demand: DataFrame,
    production_demand: DataFrame,
) -> DataFrame:
    """Return the items whose demand exceeds stock on hand plus open purchases.

    Each input must have ``item_code`` and ``qty``. The inputs are unioned and aggregated in one shuffle.
    """
    inputs = {
        "on_hand": on_hand,
        "on_order": on_order,
        "sales_demand": sales_demand,
        "production_demand": production_demand,
    }
    unioned_df = union_all(
        df.selectExpr("item_code", f"qty AS {name}") for name, df in inputs.items()
    )
    item_totals = unioned_df.groupBy("item_code").agg(
        *(total_or_zero(name).alias(name) for name in inputs)
    )
    projected_qty = F.expr(
        "on_hand + on_order - sales_demand - production_demand"
    ).cast(TOTAL)
    return item_totals.withColumn("projected_qty", projected_qty).filter(
        "projected_qty < 0 AND item_code IS NOT NULL"
    )


def allocate_material_stock(requirements: DataFrame, on_hand: DataFrame) -> DataFrame:
    """Allocate each item's stock to the work orders that require it, earliest planned start first."""
    sort_cols = ("unplanned", "planned_start_date", "work_order_id")
    requirements = requirements.withColumn("unplanned", F.isnull("planned_start_date"))
    order_demand = requirements.groupBy("item_code", *sort_cols).agg(
        total("qty").alias("needed_qty")
    )
    cumulative_df = BucketedWindow(requirements, ["item_code"], sort_cols).preceding(
        order_demand, sums={"claimed": F.col("needed_qty")}
    )
    with_stock_df = lookup_join(
        cumulative_df,
        on_hand.groupBy("item_code").agg(total("qty").alias("stock")),
        "item_code",
    )
    allocated_sql = "least(needed_qty, greatest(zeroifnull(stock) - claimed, 0))"
    return with_stock_df.selectExpr(
        "work_order_id",
        "item_code",
        "needed_qty",
        f"cast({allocated_sql} AS {TOTAL}) AS allocated_qty",
        f"cast(needed_qty - {allocated_sql} AS {TOTAL}) AS short_qty",
    )
