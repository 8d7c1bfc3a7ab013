"""Streaming aggregations over the stock ledger.

Entries can be backdated by months or mistakenly dated decades ahead, so no watermark can be set
safely. State still holds only one row per group rather than per entry, and each task pre-aggregates
its entries before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.columns import alias_columns
from tallyloom.functions.dates import DEFAULT_CALENDAR, Period
from tallyloom.session import unless_set
from tallyloom.sources.schemas import RAW_SCHEMAS
from tallyloom.sources.versioned import UpsertTable
from tallyloom.streaming.job import FileFeed, StreamingJob, FeedReader
from tallyloom.warehouse.positions import (
    POSITION_KEY,
    ledger_sort_keys,
    stock_flow_aggs,
    stock_status,
)
from tallyloom.warehouse.rules import CANCELLED_VALUES, staging_rules
from tallyloom.warehouse.staging import apply_rule

# Use RocksDB because one state row per item and warehouse is too much for the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class _LedgerAggregate(StreamingJob):
    """Base class for streaming ledger aggregations that upsert only the rows changed by each batch.

    ``cancelled_marks`` are the ``is_cancelled`` values that exclude an entry, as in the batch load.
    """

    KEYS: ClassVar[tuple[str, ...]]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        interval: str | None = None,
        cancelled_marks: Sequence[str] = CANCELLED_VALUES,
    ) -> None:
        super().__init__(spark, path, interval)
        self._rule = staging_rules(cancelled_marks)["stg_stock_ledger"]
        self.table = UpsertTable(spark, f"{self.path}/table", self.KEYS)

    def read(self) -> DataFrame:
        """Read the aggregates as of the last completed batch."""
        return self.table.read()

    def _subscribe(self, ledger_feed: FileFeed, *columns: str) -> FeedReader:
        required_cols = ("is_cancelled", "posting_date", "warehouse", *columns)
        return FeedReader(
            self.spark, ledger_feed, RAW_SCHEMAS[self._rule.raw].declared, required_cols
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_version(batch_id):
            # The batch is already written, but Spark only commits its state once the rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, batch_id)


class StockBalances(_LedgerAggregate):
    """Entry count, latest balance and stock status per item and warehouse."""

    KEYS = POSITION_KEY

    def start(self, ledger_feed: FileFeed) -> StreamingQuery:
        """Start or resume streaming the ledger."""
        reader = self._subscribe(
            ledger_feed, "name", "item_code", "qty_after_transaction"
        )
        latest_entry = F.max(
            F.struct(*ledger_sort_keys("posting_date"), "qty_after_transaction")
        )
        grouped = (
            apply_rule(reader.stream, self._rule)
            .dropna(subset=POSITION_KEY)
            .groupBy(*POSITION_KEY)
        )
        positions = grouped.agg(
            *alias_columns(entry_count=F.count("*"), latest=latest_entry)
        )
        balance_cols = alias_columns(
            entry_id="latest.entry_id",
            last_stock_movement_date="latest.posting_date",
            current_qty="latest.qty_after_transaction",
            stock_status=stock_status("latest.qty_after_transaction"),
        )
        with unless_set(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return self._start(
                positions.select(*POSITION_KEY, "entry_count", *balance_cols),
                self._store,
                reader,
                mode="update",
            )


class WeeklyStockFlow(_LedgerAggregate):
    """Entry count, inflow and outflow per warehouse and week. Backdated entries count in their posting week."""

    KEYS = ("week_start", "warehouse")

    def start(
        self,
        ledger_feed: FileFeed,
        warehouses: DataFrame,
        calendar: Period = DEFAULT_CALENDAR,
    ) -> StreamingQuery:
        """Stream the ledger for ``warehouses``, which must have ``warehouse`` and ``warehouse_name`` columns."""
        reader = self._subscribe(ledger_feed, "actual_qty")
        entries = apply_rule(reader.stream, self._rule).filter(
            calendar.covers("posting_date")
        )
        grouped = entries.groupBy(
            F.trunc("posting_date", "week").alias("week_start"), "warehouse"
        )
        weekly_df = grouped.agg(F.count("*").alias("entry_count"), *stock_flow_aggs())
        # Join after aggregating to avoid skew: even the busiest warehouse has only one row per week.
        enriched_df = weekly_df.join(warehouses, "warehouse").select(
            *self.KEYS, "warehouse_name", *weekly_df.columns[2:]
        )
        return self._start(enriched_df, self._store, reader, mode="update")
