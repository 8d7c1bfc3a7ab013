"""Reports on the material shortage snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import total
from tallyloom.functions.columns import alias_columns
from tallyloom.warehouse.positions import POSITION_KEY


def critical_stock_summary(shortages_df: DataFrame) -> DataFrame:
    """Count the positions with a shortfall, split into negative and zero balances."""
    return shortages_df.filter("is_shortfall").selectExpr(
        "'Items in Critical Stock' AS report",
        "count(*) AS shortfall_count",
        "count_if(current_qty < 0) AS negative_stock",
        "count_if(zeroifnull(current_qty) = 0) AS zero_stock",
    )


def negative_stock(shortages_df: DataFrame) -> DataFrame:
    """Return the positions with a negative balance, sorted by balance ascending."""
    negative_df = shortages_df.filter("current_qty < 0").select(
        *POSITION_KEY, "item_name", "current_qty"
    )
    return negative_df.orderBy("current_qty", *POSITION_KEY)


def shortage_by_warehouse(shortages_df: DataFrame) -> DataFrame:
    """Count shortfall positions and sum their balances per warehouse, sorted by count descending."""
    metrics = alias_columns(
        shortage_count=F.count("*"), total_shortage_qty=total("current_qty")
    )
    warehouse_totals_df = (
        shortages_df.filter("is_shortfall").groupBy("warehouse").agg(*metrics)
    )
    return warehouse_totals_df.orderBy(F.desc("shortage_count"), "warehouse")


def sales_items_out_of_stock(shortages_df: DataFrame) -> DataFrame:
    """Count the warehouses where each saleable item is out of stock, sorted by count descending."""
    out_of_stock_df = shortages_df.filter("is_sales AND is_shortfall")
    item_counts_df = out_of_stock_df.groupBy("item_code", "item_name").agg(
        F.count("*").alias("warehouses_short")
    )
    return item_counts_df.orderBy(F.desc("warehouses_short"), "item_code")
