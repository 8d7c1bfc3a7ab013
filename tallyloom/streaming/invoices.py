"""Streaming jobs that maintain invoice tables from continuous feeds.

Both jobs keep their state in tables rather than in Spark's state store. A stream-stream join without
a watermark would buffer every line indefinitely, and could not split a very large invoice across tasks.
The tables are sorted by invoice ID, so each batch reads only the files that can contain its invoices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.joins import lookup_join, union_all
from tallyloom.operators.ranking import last_per_key
from tallyloom.plans.changes import (
    INVOICE_COLUMNS,
    get_doctype_changes,
    invoice_select_exprs,
    is_valid_change,
)
from tallyloom.sources.schemas import RAW_SCHEMAS, change_log_schema
from tallyloom.sources.versioned import AppendTable, UpsertTable
from tallyloom.streaming.job import FileFeed, StreamingJob, FeedReader
from tallyloom.warehouse.facts import SIGNED_NET_AMOUNT
from tallyloom.warehouse.rules import is_submitted

_AFTER_IMAGE_COLUMNS = tuple(
    f"invoice_row.{name}" for name in ("docstatus", *INVOICE_COLUMNS.values())
)
_CHANGE_COLUMNS = (
    "change_id",
    "doctype",
    "name",
    "op",
    "modified",
    "captured_at",
    *_AFTER_IMAGE_COLUMNS,
)
_HEADER_COLUMNS = ("name", "docstatus", "customer", "posting_date", "is_return")
_LINE_COLUMNS = ("name", "parent", "item_code", "qty", "base_net_amount")


class InvoiceReplica(StreamingJob):
    """A replica of the invoice table, maintained from a CDC feed whose changes may arrive out of order.

    Each row records the change that produced it, and deleted invoices are kept as tombstones, so a
    late-arriving older change cannot overwrite a newer row or restore a deleted one. Invalid changes
    are written to ``rejected``.
    """

    def __init__(
        self, spark: SparkSession, path: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, path, interval)
        self.table = UpsertTable(
            spark, f"{self.path}/invoices", ["invoice_id"], sorted_by="invoice_id"
        )
        self.rejected = AppendTable(spark, f"{self.path}/rejected")

    def start(self, change_feed: FileFeed, raw_invoices: DataFrame) -> StreamingQuery:
        """Start or resume the CDC stream. The first run loads ``raw_invoices`` as the initial snapshot."""
        reader = FeedReader(
            self.spark, change_feed, change_log_schema(), _CHANGE_COLUMNS
        )
        columns = (
            "name AS invoice_id",
            *invoice_select_exprs(),
            "modified",
            "docstatus",
        )
        self.table.upsert(
            raw_invoices.selectExpr(
                *columns, "bigint(NULL) AS change_id", "false AS is_delete"
            ),
            0,
        )
        return self._start(
            get_doctype_changes(reader.stream, "Sales Invoice"), self._merge, reader
        )

    def read(self) -> DataFrame:
        """Read the non-deleted invoices as of the last completed batch."""
        return self.table.read().filter("NOT is_delete").drop("change_id", "is_delete")

    def _merge(self, changes: DataFrame, batch_id: int) -> None:
        self.rejected.append(changes.filter(~is_valid_change()), batch_id)
        updates_df = changes.filter(is_valid_change()).selectExpr(
            "name AS invoice_id",
            *invoice_select_exprs("after."),
            "modified",
            "after.docstatus",
            "change_id",
            "is_delete",
        )
        existing_df = self.table.matching(updates_df, batch_id)
        latest_df = last_per_key(
            existing_df.unionByName(updates_df),
            ["invoice_id"],
            ["modified", "change_id"],
        )
        self.table.upsert(latest_df, batch_id + 1)


class InvoiceLineFacts(StreamingJob):
    """Invoice line facts joined from separate header and line feeds, assuming each record is delivered once.

    A line that arrives before its header is buffered with no timeout and emitted in the batch that
    contains the header. In addition to the facts, each header and each buffered line is stored once.
    """

    def __init__(
        self, spark: SparkSession, path: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, path, interval)
        self.facts = AppendTable(spark, f"{self.path}/facts")
        self._headers = AppendTable(
            spark, f"{self.path}/headers", sorted_by="invoice_id"
        )
        self._early_lines = AppendTable(
            spark, f"{self.path}/early_lines", sorted_by="invoice_id"
        )

    def start(self, header_feed: FileFeed, line_feed: FileFeed) -> StreamingQuery:
        """Start or resume streaming both feeds."""
        header_sql = "name AS invoice_id, customer, posting_date AS invoice_date, docstatus, is_return <=> 1 AS is_return"
        line_sql = "name AS item_id, parent AS invoice_id, item_code, qty, base_net_amount AS net_amount"
        header_reader = FeedReader(
            self.spark,
            header_feed,
            RAW_SCHEMAS["sales_invoice"].declared,
            _HEADER_COLUMNS,
        )
        line_reader = FeedReader(
            self.spark,
            line_feed,
            RAW_SCHEMAS["sales_invoice_item"].declared,
            _LINE_COLUMNS,
        )
        streams = [
            header_reader.stream.selectExpr(f"struct({header_sql}) AS header"),
            line_reader.stream.selectExpr(f"struct({line_sql}) AS line"),
        ]
        return self._start(union_all(streams), self._match, header_reader, line_reader)

    def read(self) -> DataFrame:
        """Read the facts as of the last completed batch."""
        return self.facts.read()

    def waiting_lines(self) -> DataFrame:
        """Return the buffered lines whose header has not arrived yet."""
        return lookup_join(
            self._early_lines.read(), self._headers.read(), "invoice_id", "left_anti"
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join lines to headers using the previous batch's state, so a replay after any write is idempotent."""
        headers = new_headers = batch_df.select("header.*").filter(
            "invoice_id IS NOT NULL"
        )
        lines = new_lines = batch_df.select("line.*").filter("invoice_id IS NOT NULL")
        if batch_id:
            existing_headers = self._headers.matching(
                union_all([new_headers, new_lines]), batch_id - 1
            )
            new_headers = new_headers.join(existing_headers, "invoice_id", "left_anti")
            headers = new_headers.unionByName(existing_headers)
            lines = new_lines.unionByName(
                self._early_lines.matching(new_headers, batch_id - 1)
            )
        columns = (
            "item_id",
            "invoice_id",
            "customer",
            "invoice_date",
            "item_code",
            "qty",
            SIGNED_NET_AMOUNT,
        )
        matched_lines = lookup_join(
            lines, headers.filter(is_submitted(F.col)), "invoice_id", "inner"
        )
        self.facts.append(matched_lines.selectExpr(*columns), batch_id)
        self._early_lines.append(
            lookup_join(new_lines, headers, "invoice_id", "left_anti"), batch_id
        )
        self._headers.append(new_headers, batch_id)
