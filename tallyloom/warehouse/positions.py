"""Stock positions: the balance of each item in each warehouse, taken from its latest ledger entry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import total_or_zero
from tallyloom.functions.columns import ColumnOrName, alias_columns, nulls_highest
from tallyloom.operators.ranking import last_per_key

POSITION_KEY = ("item_code", "warehouse")


def ledger_sort_keys(date_column: str) -> list[ColumnOrName]:
    """Return keys that sort ledger entries by date (nulls highest), then by id. Time of day is ignored."""
    return [*nulls_highest(date_column), "entry_id"]


def get_latest_entries(
    df: DataFrame, date_column: str, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return ``columns`` from the latest entry for each combination of item, warehouse and ``per`` columns."""
    keys = [*POSITION_KEY, *per]
    projection = dict.fromkeys([*keys, date_column, "entry_id", *columns])
    return last_per_key(
        df.dropna(subset=POSITION_KEY).selectExpr(*projection),
        keys,
        ledger_sort_keys(date_column),
    )


def stock_status(qty: ColumnOrName) -> Column:
    """Classify a stock balance, treating null as 0."""
    balance = F.zeroifnull(qty)
    return (
        F.when(balance > 0, "Available")
        .when(balance < 0, "Negative")
        .otherwise("Zero Stock")
    )


def stock_flow_aggs() -> list[Column]:
    """Return the ``qty_in`` and ``qty_out`` aggregates. ``qty_out`` stays negative, and both default to 0."""
    qty = F.col("actual_qty")
    return alias_columns(
        qty_in=total_or_zero(qty, qty > 0), qty_out=total_or_zero(qty, qty < 0)
    )
