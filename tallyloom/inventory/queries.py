"""Entry points for running inventory reports on the export or stored warehouse at ``path``."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyloom.dashboards.slicing import SELECT_ALL, Selection, filter_fact_rows
from tallyloom.functions.dates import Period
from tallyloom.inventory import balances, history, shortages, traceability, traffic
from tallyloom.warehouse.storage import open_mart, open_staging
from tallyloom.warehouse.tables import MOVEMENTS, SHORTAGES

_LEDGER_TABLE = "stg_stock_ledger"


def critical_stock_summary(spark: SparkSession, path: str) -> DataFrame:
    """Count the stock positions with a zero or negative balance."""
    return shortages.critical_stock_summary(open_mart(spark, path).rows(SHORTAGES))


def negative_stock(spark: SparkSession, path: str) -> DataFrame:
    """List the stock items whose latest balance in a warehouse is negative."""
    return shortages.negative_stock(open_mart(spark, path).rows(SHORTAGES))


def shortage_by_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """Rank warehouses by the number of positions with a zero or negative balance."""
    return shortages.shortage_by_warehouse(open_mart(spark, path).rows(SHORTAGES))


def sales_items_out_of_stock(spark: SparkSession, path: str) -> DataFrame:
    """Count the warehouses where each saleable stock item is out of stock."""
    return shortages.sales_items_out_of_stock(open_mart(spark, path).rows(SHORTAGES))


def current_stock_by_location(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest balance for each item and warehouse."""
    mart = open_mart(spark, path)
    items_df = mart.items("item_name")
    warehouses_df = mart.warehouses("warehouse_name")
    return balances.current_stock_by_location(
        mart.dated(MOVEMENTS), items_df, warehouses_df
    )


def stock_moved_on_last_day(spark: SparkSession, path: str) -> DataFrame:
    """Return closing balances for the positions with movements on the ledger's last day."""
    mart = open_mart(spark, path)
    items_df = mart.items("item_name")
    warehouses_df = mart.warehouses("warehouse_name")
    return balances.stock_moved_on_last_day(
        mart.dated(MOVEMENTS), items_df, warehouses_df
    )


def stock_lookup(
    spark: SparkSession,
    path: str,
    item_code: str = "PKG-POLYBAG",
    warehouse: str = "Arvenpur Stores - VW",
) -> DataFrame:
    """Look up the current balance of one item in one warehouse."""
    return balances.stock_lookup(
        open_mart(spark, path).dated(MOVEMENTS), item_code, warehouse
    )


def latest_day_balances(spark: SparkSession, path: str) -> DataFrame:
    """List all entries from the latest movement date of each item and warehouse pair."""
    mart = open_mart(spark, path)
    return balances.latest_day_balances(
        mart.dated(MOVEMENTS), mart.items(), mart.warehouses()
    )


def last_day_stock_value(spark: SparkSession, path: str) -> DataFrame:
    """Sum the stock values recorded on the ledger's last day per warehouse."""
    mart = open_mart(spark, path)
    return balances.last_day_stock_value(
        mart.dated(MOVEMENTS), mart.warehouses("warehouse_id")
    )


def inventory_position(
    spark: SparkSession, path: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the current inventory valuation overall, by warehouse and by item group.

    If a period is selected, the valuation is as of the end of that period.
    """
    mart = open_mart(spark, path)
    movements_df = filter_fact_rows(
        mart, MOVEMENTS, selection.with_history(mart.calendar)
    )
    return balances.inventory_position(
        movements_df, mart.items("item_group"), mart.warehouses()
    )


def warehouse_tree_stock(spark: SparkSession, path: str) -> DataFrame:
    """Roll up current stock through the warehouse hierarchy."""
    mart = open_mart(spark, path)
    return balances.warehouse_tree_stock(
        mart.dated(MOVEMENTS), mart.staging.raw("warehouse")
    )


def daily_stock_flow(spark: SparkSession, path: str) -> DataFrame:
    """Sum inbound and outbound quantity per day."""
    return history.daily_stock_flow(open_mart(spark, path).rows(MOVEMENTS))


def month_end_stock(
    spark: SparkSession,
    path: str,
    since: date = date(2022, 4, 1),
    as_of: date | None = None,
) -> DataFrame:
    """Reconstruct each warehouse's closing stock for every month from ``since`` that has ended by ``as_of``."""
    mart = open_mart(spark, path, as_of)
    last_month_end = (mart.as_of + timedelta(days=1)).replace(day=1) - timedelta(days=1)
    return history.month_end_stock(
        mart.staging.read(_LEDGER_TABLE), Period(since, last_month_end)
    )


def stock_ageing(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """Split stock on hand into age bands to identify slow-moving inventory."""
    mart = open_mart(spark, path, as_of)
    return history.stock_ageing(mart.staging.read(_LEDGER_TABLE), mart.as_of)


def days_of_cover(
    spark: SparkSession, path: str, as_of: date | None = None, days: int = 90
) -> DataFrame:
    """Estimate how many days each position's stock will last at its recent issue rate."""
    mart = open_mart(spark, path, as_of)
    return history.days_of_cover(mart.staging.read(_LEDGER_TABLE), mart.as_of, days)


def ledger_balance_audit(spark: SparkSession, path: str) -> DataFrame:
    """Find entries whose balance differs from the previous balance plus the movement."""
    return history.ledger_balance_audit(open_staging(spark, path).read(_LEDGER_TABLE))


def batch_recall_groups(spark: SparkSession, path: str) -> DataFrame:
    """Group batches that are connected through production, for recall traceability."""
    return traceability.batch_recall_groups(
        open_staging(spark, path).read(_LEDGER_TABLE)
    )


def approx_movement_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Estimate movement size quantiles per warehouse and direction."""
    return traffic.movement_quantiles(open_mart(spark, path).rows(MOVEMENTS))


def approx_busiest_items(
    spark: SparkSession, path: str, share: float = 0.002
) -> DataFrame:
    """Find the items that account for the most ledger entries."""
    return traffic.find_frequent_items(open_mart(spark, path).rows(MOVEMENTS), share)
