"""Stock history reports: flows, period-end balances, ageing and ledger reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.amounts import TOTAL, ratio, total, total_or_zero
from tallyloom.functions.columns import alias_columns
from tallyloom.functions.dates import Period, days_before, month_start
from tallyloom.operators.series import MONTH_COL, monthly_window, fill_missing_months
from tallyloom.operators.split_window import BucketedWindow
from tallyloom.warehouse.positions import (
    POSITION_KEY,
    ledger_sort_keys,
    stock_flow_aggs,
    get_latest_entries,
)

AGE_BANDS = {
    "qty_0_30": "age <= 30",
    "qty_31_90": "age BETWEEN 31 AND 90",
    "qty_91_365": "age BETWEEN 91 AND 365",
    "qty_over_365": "age > 365",
}


def daily_stock_flow(movements_df: DataFrame) -> DataFrame:
    """Sum inbound and outbound quantity per day. Movements outside the calendar are grouped under a null key."""
    return movements_df.groupBy("date_id").agg(*stock_flow_aggs())


def month_end_stock(ledger_df: DataFrame, period: Period) -> DataFrame:
    """Return each warehouse's month-end position count, quantity and value for every month overlapping ``period``.

    To avoid replicating every position across all months, this computes each position's delta in the months
    it has movements, sums the deltas per warehouse, and takes a running total. Returns no rows if the period
    ends before it starts.
    """
    posted_df = ledger_df.filter(
        F.col("posting_date") <= F.last_day(F.lit(period.last))
    )
    posted_df = posted_df.filter(F.lit(period.first <= period.last))
    with_month_df = posted_df.withColumn(
        MONTH_COL, month_start(F.greatest("posting_date", F.lit(period.first)))
    )
    closing_df = get_latest_entries(
        with_month_df,
        "posting_date",
        ["qty_after_transaction", "stock_value"],
        per=[MONTH_COL],
    )
    metrics = {
        "positions": F.lit(1),
        "closing_qty": F.zeroifnull("qty_after_transaction"),
        "closing_value": F.zeroifnull("stock_value"),
    }
    deltas_df = closing_df.withColumns(metrics).withColumns(
        {
            name: F.col(name)
            - F.lag(name, default=0).over(monthly_window(*POSITION_KEY))
            for name in metrics
        }
    )
    monthly_df = deltas_df.groupBy("warehouse", MONTH_COL).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    running_totals_df = fill_missing_months(
        monthly_df, ["warehouse"], through=period.last
    ).withColumns(
        {name: F.sum(name).over(monthly_window("warehouse")) for name in metrics}
    )
    amount_exprs = (
        f"cast({name} AS {TOTAL}) AS {name}"
        for name in ("closing_qty", "closing_value")
    )
    return running_totals_df.selectExpr(
        f"last_day({MONTH_COL}) AS month_end", "warehouse", "positions", *amount_exprs
    )


def stock_ageing(ledger_df: DataFrame, as_of: date) -> DataFrame:
    """Split each position's stock on hand into ``AGE_BANDS``, assuming stock is issued FIFO.

    Receipts are pre-aggregated per day and issues into a single row before the window sort, so even a
    heavily skewed position contributes at most one receipt row per day.
    """
    posted_df = ledger_df.dropna(subset=POSITION_KEY).filter(
        F.col("posting_date") <= as_of
    )
    received_on = F.expr("if(actual_qty > 0, posting_date, NULL) AS received_on")
    daily_df = posted_df.groupBy(*POSITION_KEY, received_on).agg(
        F.sum("actual_qty").alias("qty")
    )
    newest_first_window = Window.partitionBy(*POSITION_KEY).orderBy(
        F.desc_nulls_last("received_on")
    )
    full_window = newest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    newer_receipts_window = newest_first_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    aged_df = daily_df.withColumns(
        {
            "on_hand": F.sum("qty").over(full_window),
            "received_since": F.zeroifnull(F.sum("qty").over(newer_receipts_window)),
            "age": days_before(as_of, "received_on"),
        }
    )
    remaining_df = aged_df.selectExpr(
        "*", "least(qty, on_hand - received_since) AS unissued"
    ).filter("unissued > 0")
    band_aggs = {
        name: total_or_zero("unissued", F.expr(predicate))
        for name, predicate in AGE_BANDS.items()
    }
    metrics = alias_columns(
        on_hand=total("unissued"), **band_aggs, oldest_date=F.min("received_on")
    )
    return remaining_df.groupBy(*POSITION_KEY).agg(*metrics)


def days_of_cover(ledger_df: DataFrame, as_of: date, days: int) -> DataFrame:
    """Estimate days of cover per in-stock position from its issues in the last ``days`` days; null if it had none."""
    posted_df = ledger_df.dropna(subset=POSITION_KEY).filter(
        F.col("posting_date") <= as_of
    )
    is_issue = F.col("actual_qty") < 0
    is_recent = days_before(as_of, "posting_date") < days
    metrics = alias_columns(
        current_qty=F.max_by(
            "qty_after_transaction", F.struct(*ledger_sort_keys("posting_date"))
        ),
        issued_qty=total_or_zero(-F.col("actual_qty"), is_issue & is_recent),
        last_issue_date=F.max(F.when(is_issue, F.col("posting_date"))),
    )
    in_stock_df = (
        posted_df.groupBy(*POSITION_KEY).agg(*metrics).filter("current_qty > 0")
    )
    return in_stock_df.withColumn(
        "days_of_cover", ratio(F.col("current_qty") * days, "issued_qty")
    )


def ledger_balance_audit(ledger_df: DataFrame) -> DataFrame:
    """Return entries whose recorded balance differs from the previous recorded balance plus the movement.

    ``running_qty`` is the balance recomputed as a running total from the position's first entry.
    """
    order_cols = ("posting_date", "posting_time", "creation", "entry_id")
    entries_df = ledger_df.dropna(subset=[*POSITION_KEY, "posting_date"]).selectExpr(
        *POSITION_KEY,
        *order_cols,
        "zeroifnull(actual_qty) AS moved",
        "zeroifnull(qty_after_transaction) AS recorded_qty",
    )
    windowed_df = BucketedWindow(entries_df, POSITION_KEY, order_cols).preceding(
        entries_df,
        sums={"moved_before": F.col("moved")},
        nearest={"recorded_before": F.col("recorded_qty")},
    )
    audited_df = windowed_df.selectExpr(
        "entry_id",
        *POSITION_KEY,
        "posting_date",
        "recorded_qty",
        f"cast(zeroifnull(recorded_before) + moved AS {TOTAL}) AS expected_qty",
        f"cast(moved_before + moved AS {TOTAL}) AS running_qty",
    )
    return audited_df.filter("recorded_qty != expected_qty")
