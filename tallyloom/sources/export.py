"""Read a Parquet export of the ERP system, in which some documents store child rows as nested arrays."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyloom.parallel import once_per_table


@dataclass(frozen=True)
class ExportMapping:
    """Maps a flat raw table to its location in the export.

    ``doctype`` filters a shared file to one document type. ``children`` names the array column to
    explode into rows, and ``owner`` names the output column that holds the parent document's name.
    """

    file: str
    doctype: str | None = None
    children: str | None = None
    owner: str | None = None


EXPORT_MAPPINGS = {
    "stock_ledger_entry": ExportMapping("stock_ledger_entry"),
    "sales_order": ExportMapping("sales_order"),
    "sales_order_item": ExportMapping("sales_order_item"),
    "sales_invoice": ExportMapping("sales_invoice"),
    "sales_invoice_item": ExportMapping("sales_invoice_item"),
    "customer": ExportMapping("customer_master"),
    "item": ExportMapping("item_master"),
    "bom": ExportMapping("item_master", children="boms", owner="item"),
    "item_variant_attribute": ExportMapping("item_variant_attribute"),
    "warehouse": ExportMapping("warehouse_master"),
    "work_order": ExportMapping("work_order"),
    "work_order_item": ExportMapping(
        "work_order", children="materials", owner="parent"
    ),
    "job_card": ExportMapping("work_order", children="job_cards", owner="work_order"),
    "purchase_order": ExportMapping("buying_document", "Purchase Order"),
    "purchase_order_item": ExportMapping(
        "buying_document", "Purchase Order", "line_items", "parent"
    ),
    "material_request": ExportMapping("buying_document", "Material Request"),
    "material_request_item": ExportMapping(
        "buying_document", "Material Request", "line_items", "parent"
    ),
}

CHANGE_LOG = "change_log"


class ExportSource:
    """Exposes a folder of ``<name>.parquet`` files or directories as flat raw tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._open = once_per_table(
            lambda name: spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")
        )

    def names(self) -> list[str]:
        """Return the names of the flat tables in the export."""
        return list(EXPORT_MAPPINGS)

    def read(self, name: str) -> DataFrame:
        """Read a flat raw table without filtering or cleaning it."""
        mapping = EXPORT_MAPPINGS[name]
        if mapping.children:
            return explode_children(self.documents(name), mapping)
        array_cols = [
            other.children
            for other in EXPORT_MAPPINGS.values()
            if other.file == mapping.file and other.children
        ]
        return self.documents(name).drop(*array_cols)

    def documents(self, name: str) -> DataFrame:
        """Read the source documents of a raw table, with their nested arrays intact."""
        mapping = EXPORT_MAPPINGS[name]
        documents = self.file(mapping.file)
        return (
            documents.filter(documents.doctype == mapping.doctype)
            if mapping.doctype
            else documents
        )

    def file(self, name: str) -> DataFrame:
        """Read an export file without transforming it."""
        return self._open(name)


def explode_children(
    documents: DataFrame,
    mapping: ExportMapping,
    extra_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Explode the child array into rows, adding the parent's name and the 1-based position as ``idx``.

    ``extra_cols`` maps additional column names to SQL expressions evaluated on the parent document.
    """
    parent_cols = {mapping.owner: "name", **(extra_cols or {})}
    exploded = documents.selectExpr(
        *(f"{expression} AS {name}" for name, expression in parent_cols.items()),
        f"posexplode({mapping.children}) AS (_position, _child)",
    )
    return exploded.selectExpr("_child.*", "_position + 1 AS idx", *parent_cols)
