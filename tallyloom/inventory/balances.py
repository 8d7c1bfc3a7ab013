"""Stock balance reports for the different definitions of current stock that the ledger supports.

``movements_df`` holds the stock movement facts filtered to the calendar range, which prevents an entry
with a mistyped year from being selected as the latest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import TOTAL, total, total_or_zero
from tallyloom.functions.columns import alias_columns
from tallyloom.operators.hierarchy import subtree_totals
from tallyloom.operators.joins import lookup_join, union_all
from tallyloom.warehouse.positions import POSITION_KEY, get_latest_entries

_DATE_COLUMN = "transaction_date"


def current_stock_by_location(
    movements_df: DataFrame, items_df: DataFrame, warehouses_df: DataFrame
) -> DataFrame:
    """Return the latest balance per known item and warehouse, flagging those from the ledger's last day."""
    positions_df = _join_dimensions(
        get_latest_entries(movements_df, _DATE_COLUMN, ["qty_after_transaction"]),
        items_df,
        warehouses_df,
    )
    metrics = alias_columns(
        current_qty="qty_after_transaction",
        moved_on_last_day=_is_on_last_day(movements_df),
    )
    return positions_df.select(*POSITION_KEY, "item_name", "warehouse_name", *metrics)


def stock_moved_on_last_day(
    movements_df: DataFrame, items_df: DataFrame, warehouses_df: DataFrame
) -> DataFrame:
    """Return closing balances for the positions with movements on the ledger's last day."""
    closing_df = get_latest_entries(
        movements_df.filter(_is_on_last_day(movements_df)),
        _DATE_COLUMN,
        ["qty_after_transaction"],
    )
    columns = (
        *POSITION_KEY,
        "item_name",
        "warehouse_name",
        "qty_after_transaction AS current_qty",
    )
    return _join_dimensions(closing_df, items_df, warehouses_df).selectExpr(*columns)


def stock_lookup(movements_df: DataFrame, item_code: str, warehouse: str) -> DataFrame:
    """Return an item's latest balance in a warehouse, or no rows if it has no movements there."""
    entries_df = movements_df.filter(
        (F.col("item_code") == item_code) & (F.col("warehouse") == warehouse)
    )
    balances_df = entries_df.selectExpr(
        "entry_id",
        f"{_DATE_COLUMN} AS posting_date",
        "qty_after_transaction AS current_qty",
    )
    return balances_df.orderBy(F.desc("posting_date"), F.desc("entry_id")).limit(1)


def latest_day_balances(
    movements_df: DataFrame, items_df: DataFrame, warehouses_df: DataFrame
) -> DataFrame:
    """Return all entries from the latest movement date of each known item and warehouse pair."""
    latest_dates_df = _join_dimensions(
        movements_df.groupBy(*POSITION_KEY).agg(
            F.max(_DATE_COLUMN).alias(_DATE_COLUMN)
        ),
        items_df,
        warehouses_df,
    )
    entries_df = lookup_join(
        movements_df, latest_dates_df, [*POSITION_KEY, _DATE_COLUMN], "left_semi"
    )
    return entries_df.selectExpr(
        "entry_id",
        *POSITION_KEY,
        f"{_DATE_COLUMN} AS posting_date",
        "qty_after_transaction",
    )


def last_day_stock_value(
    movements_df: DataFrame, warehouses_df: DataFrame
) -> DataFrame:
    """Sum the stock values on the ledger's last day per warehouse, grouping unknown warehouses under a null ID.

    This includes all entries from that day and no others, so it is not a valuation; use ``inventory_position``.
    """
    grouped = movements_df.filter(_is_on_last_day(movements_df)).groupBy(
        "warehouse", F.col(_DATE_COLUMN).alias("posting_date")
    )
    totals_df = grouped.agg(
        *alias_columns(entry_count=F.count("*"), stock_value=total("stock_value"))
    )
    grouped_by_id = totals_df.join(warehouses_df, "warehouse", "left").groupBy(
        "warehouse_id", "posting_date"
    )
    return grouped_by_id.agg(
        *alias_columns(
            entry_count=F.sum("entry_count"), stock_value=total("stock_value")
        )
    )


def inventory_position(
    movements_df: DataFrame, items_df: DataFrame, warehouses_df: DataFrame
) -> DataFrame:
    """Aggregate current stock quantity and value overall, by warehouse and by item group."""
    positions_df = _join_dimensions(
        _get_latest_balances(movements_df), items_df, warehouses_df
    )
    stack_expr = "stack(3, 'total', NULL, 'warehouse', warehouse, 'item_group', item_group) AS (breakdown, member)"
    total_placeholder_df = movements_df.sparkSession.sql("SELECT 'total' AS breakdown")
    stacked_df = union_all(
        [positions_df.selectExpr("*", stack_expr), total_placeholder_df]
    )
    return stacked_df.groupBy("breakdown", "member").agg(*_position_totals())


def warehouse_tree_stock(
    movements_df: DataFrame, raw_warehouses_df: DataFrame
) -> DataFrame:
    """Roll up current stock for each warehouse or warehouse group, including all its descendants."""
    node_stock_df = (
        _get_latest_balances(movements_df)
        .groupBy(F.col("warehouse").alias("node"))
        .agg(*_position_totals())
    )
    metric_cols = node_stock_df.columns[1:]
    tree_df = raw_warehouses_df.selectExpr(
        "name AS node", "parent_warehouse AS parent", "1L AS subtree_size"
    )
    nodes_df = tree_df.join(node_stock_df, "node", "left").withColumns(
        {name: F.zeroifnull(name) for name in metric_cols}
    )
    amount_exprs = (
        f"cast({name} AS {TOTAL}) AS {name}" for name in ("stock_qty", "stock_value")
    )
    totals_df = subtree_totals(nodes_df, ["subtree_size", *metric_cols])
    return totals_df.selectExpr(
        "node AS warehouse_id", "subtree_size", "positions", *amount_exprs
    )


def _join_dimensions(
    positions_df: DataFrame, items_df: DataFrame, warehouses_df: DataFrame
) -> DataFrame:
    return lookup_join(
        lookup_join(positions_df, warehouses_df, "warehouse", "inner"),
        items_df,
        "item_code",
        "inner",
    )


def _is_on_last_day(movements_df: DataFrame) -> Column:
    return F.col(_DATE_COLUMN) == movements_df.agg(F.max(_DATE_COLUMN)).scalar()


def _get_latest_balances(movements_df: DataFrame) -> DataFrame:
    return get_latest_entries(
        movements_df, _DATE_COLUMN, ["qty_after_transaction", "stock_value"]
    )


def _position_totals() -> list[Column]:
    return alias_columns(
        positions=F.count("warehouse"),
        stock_qty=total_or_zero("qty_after_transaction"),
        stock_value=total_or_zero("stock_value"),
    )
