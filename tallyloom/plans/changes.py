"""Read and apply the change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import union_all
from tallyloom.operators.ranking import last_per_key
from tallyloom.sources import TableSource
from tallyloom.sources.schemas import conform_to_raw_schema

# Maps each doctype to the change log column that holds its after-image.
ROW_COLUMNS = {"Sales Invoice": "invoice_row", "Customer": "customer_row"}
# Maps each raw table covered by CDC to its doctype in the change log.
CDC_TABLE_DOCTYPES = {"sales_invoice": "Sales Invoice", "customer": "Customer"}

# Maps each invoice column synced from the CDC feed to its raw source column.
INVOICE_COLUMNS = {
    "customer": "customer",
    "posting_date": "posting_date",
    "due_date": "due_date",
    "net_total": "base_net_total",
    "grand_total": "base_grand_total",
}


def get_doctype_changes(change_log: DataFrame, doctype: str) -> DataFrame:
    """Return the changes for one doctype, with the new values as ``after`` and an ``is_delete`` flag."""
    return change_log.filter(F.col("doctype") == doctype).selectExpr(
        "change_id",
        "name",
        "modified",
        "captured_at",
        "op = 'delete' AS is_delete",
        f"{ROW_COLUMNS[doctype]} AS after",
    )


def is_valid_change() -> Column:
    """Return a predicate requiring a ``modified`` timestamp and, except for deletes, an after-image."""
    return F.expr("modified IS NOT NULL AND (is_delete OR after IS NOT NULL)")


def invoice_select_exprs(prefix: str = "") -> list[str]:
    """Return expressions that select ``INVOICE_COLUMNS`` from a raw invoice or the struct named by ``prefix``."""
    return [
        f"{prefix}{raw_column} AS {alias}"
        for alias, raw_column in INVOICE_COLUMNS.items()
    ]


class CdcMergedSource:
    """A source of raw snapshot tables with CDC changes merged into the invoice and customer tables.

    Each row takes its latest valid change by ``modified`` and ``change_id``, unless the snapshot row is newer.
    """

    def __init__(self, snapshot: TableSource, change_log: DataFrame) -> None:
        self.spark = snapshot.spark
        self._snapshot = snapshot
        self._change_log = change_log

    def names(self) -> list[str]:
        """Return the snapshot's table names."""
        return self._snapshot.names()

    def read(self, name: str) -> DataFrame:
        """Read a table with its CDC changes applied."""
        snapshot_df = self._snapshot.read(name)
        if name not in CDC_TABLE_DOCTYPES:
            return snapshot_df
        changes = get_doctype_changes(
            self._change_log, CDC_TABLE_DOCTYPES[name]
        ).filter(is_valid_change())
        flattened_changes = changes.select(
            "name", "modified", "after.*", "change_id", "is_delete"
        )
        latest = last_per_key(
            union_all([conform_to_raw_schema(snapshot_df, name), flattened_changes]),
            ["name"],
            ["modified", "change_id"],
        )
        return latest.filter("is_delete IS NOT TRUE").select(*snapshot_df.columns)
