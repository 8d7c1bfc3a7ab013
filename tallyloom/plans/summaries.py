"""Pre-aggregated summary tables that let dashboards avoid scanning the fact tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import total, total_or_zero
from tallyloom.functions.columns import alias_columns, nulls_highest
from tallyloom.functions.dates import month_start, timestamp_ntz_literal
from tallyloom.operators.joins import lookup_join
from tallyloom.sources import files
from tallyloom.sources.folder import TableFolder
from tallyloom.warehouse.positions import stock_flow_aggs

SALES_SUMMARY = "agg_sales_by_territory"
STOCK_SUMMARY = "agg_stock_by_month"

_ITEM_GROUPS_TABLE = "agg_stock_item_groups"


def build_sales_summary(invoices: DataFrame) -> DataFrame:
    """Aggregate net revenue, quantity, invoice count and customer count per territory, by month and quarter.

    Both grains roll up from one aggregate per customer and month, so the invoices are shuffled once.
    """
    monthly = invoices.groupBy(
        month_start("invoice_date").alias("month"), "territory", "customer"
    ).agg(
        *alias_columns(
            revenue=total("signed_net_amount"),
            qty=total("qty"),
            invoices=F.count_distinct("invoice_id"),
        )
    )
    period_expr = "stack(2, 'month', month, 'quarter', trunc(month, 'quarter')) AS (grain, period_start)"
    measures = alias_columns(
        revenue_net=total("revenue"),
        invoiced_qty=total("qty"),
        invoice_count=F.sum("invoices"),
        customer_count=F.count_distinct("customer"),
    )
    return (
        monthly.selectExpr("*", period_expr)
        .groupBy("grain", "period_start", "territory")
        .agg(*measures)
    )


def write_sales_summary(invoices: DataFrame, target: TableFolder) -> DataFrame:
    """Overwrite the sales summary, partitioned by grain and period to allow partition pruning."""
    summary = build_sales_summary(invoices)
    _overwrite_partitioned_table(
        target, SALES_SUMMARY, summary, ["grain", "period_start"]
    )
    return target.read(SALES_SUMMARY).select(*summary.columns)


def build_stock_summary(entries: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate entry count, stock flows and value change per month, item group and warehouse."""
    grouped = lookup_join(entries, items, "item_code").groupBy(
        month_start("posting_date").alias("month_start"), "item_group", "warehouse"
    )
    value_change = total_or_zero("stock_value_difference").alias("value_change")
    return grouped.agg(
        F.count("*").alias("entry_count"), *stock_flow_aggs(), value_change
    )


class StockSummary:
    """The stored monthly stock summary.

    ``entries`` are staged ledger entries within the calendar range, and ``items`` maps each item code to its
    group. An entry's ``creation`` is its arrival time, which can be months after its posting date.

    For change detection, a checksum of each month's entries and the item group mapping used are stored
    alongside the summary. A timestamp watermark would miss entries that were hard-deleted or moved to
    another month.
    """

    def __init__(self, target: TableFolder) -> None:
        self._target = target
        self._marks_path = target.location(f"_{STOCK_SUMMARY}_marks.json")

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return self._target.is_complete(STOCK_SUMMARY) and self._target.is_complete(
            _ITEM_GROUPS_TABLE
        )

    def load(self, entries: DataFrame, items: DataFrame, cutoff: datetime) -> None:
        """Rebuild the summary from the entries that arrived before ``cutoff``."""
        initial_entries = entries.filter(_arrived_before(cutoff))
        summary = build_stock_summary(initial_entries, items).withColumn(
            "refreshed", F.lit(False)
        )
        _overwrite_partitioned_table(
            self._target, STOCK_SUMMARY, summary, ["month_start"]
        )
        self._store_marks(_compute_monthly_checksums(initial_entries))
        self._target.replace(_ITEM_GROUPS_TABLE, items)

    def refresh(self, entries: DataFrame, items: DataFrame) -> list[date]:
        """Overwrite and return the months affected by inserted, updated or deleted entries or item group changes.

        Those months are recomputed from all their entries, so the result matches a full rebuild.
        """
        stored = files.read_json_record(self._target.spark, self._marks_path)
        old_checksums = {
            date.fromisoformat(month): checksum for month, checksum in stored.items()
        }
        new_checksums = _compute_monthly_checksums(entries)
        changed_months = {
            month
            for month in old_checksums | new_checksums
            if old_checksums.get(month) != new_checksums.get(month)
        }
        affected_months = sorted(
            changed_months.union(self._months_of_regrouped(entries, items))
        )
        if affected_months:
            # Invalidate the checksums first: if this run fails, the next reprocesses these months regardless of its input.
            self._store_marks(
                old_checksums | dict.fromkeys(affected_months, "unfinished")
            )
            affected_entries = entries.filter(
                (F.col("posting_date") >= affected_months[0])
                & month_start("posting_date").isin(affected_months)
            )
            summary = build_stock_summary(affected_entries, items).withColumn(
                "refreshed", F.lit(True)
            )
            self._target.replace_partitions(
                STOCK_SUMMARY,
                _repartition_for_write(summary, ["month_start"]),
                ["month_start"],
            )
            self._target.empty_partitions(
                STOCK_SUMMARY,
                "month_start",
                old_checksums.keys() - new_checksums.keys(),
            )
            self._target.replace(_ITEM_GROUPS_TABLE, items)
            self._store_marks(new_checksums)
        return affected_months

    def read(self) -> DataFrame:
        """Read the summary; ``refreshed`` flags the months overwritten since the last full load."""
        return self._target.read(STOCK_SUMMARY).select(
            *self._target.schema(STOCK_SUMMARY).names
        )

    def _months_of_regrouped(
        self, entries: DataFrame, items: DataFrame
    ) -> Collection[date]:
        previous_groups = self._target.read(_ITEM_GROUPS_TABLE).withColumnRenamed(
            "item_group", "used_group"
        )
        reclassified_items = (
            items.join(previous_groups, "item_code", "full")
            .filter("NOT item_group <=> used_group")
            .select("item_code")
        )
        return (
            []
            if reclassified_items.isEmpty()
            else _compute_monthly_checksums(
                lookup_join(entries, reclassified_items, "item_code", "left_semi")
            )
        )

    def _store_marks(self, checksums: dict[date, str]) -> None:
        files.write_json_record(
            self._target.spark,
            self._marks_path,
            {str(month): checksum for month, checksum in checksums.items()},
        )


def _compute_monthly_checksums(entries: DataFrame) -> dict[date, str]:
    """Return a checksum of the summary's input columns per month. The calendar range bounds the rows collected."""
    hash_inputs = nulls_highest(
        "item_code", "warehouse", "actual_qty", "stock_value_difference"
    )
    checksum = F.sum(F.xxhash64(*hash_inputs).cast("decimal(28,0)")).cast("string")
    return dict(entries.groupBy(month_start("posting_date")).agg(checksum).collect())


def _arrived_before(cutoff: datetime) -> Column:
    """Return a predicate for entries created before ``cutoff``. Entries with a null ``creation`` count as new."""
    return (F.col("creation") < timestamp_ntz_literal(cutoff)) & F.isnotnull("creation")


def _repartition_for_write(summary: DataFrame, partition_by: list[str]) -> DataFrame:
    """Repartition so that each output partition gets one file and the files are written in parallel."""
    return summary.repartition(
        summary.sparkSession.sparkContext.defaultParallelism, *partition_by
    )


def _overwrite_partitioned_table(
    target: TableFolder, name: str, summary: DataFrame, partition_by: list[str]
) -> None:
    target.replace(name, _repartition_for_write(summary, partition_by), partition_by)
