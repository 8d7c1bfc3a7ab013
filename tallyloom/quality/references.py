"""Detection of references missing from master data, with suggested corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import folded
from tallyloom.operators.joins import lookup_join, union_all
from tallyloom.warehouse.staging import Staging

# Raw master table -> (foreign key column in referencing tables, key column in the master table).
_MASTER_KEY_COLUMNS = {
    "customer": ("customer", "name"),
    "item": ("item_code", "item_code"),
    "warehouse": ("warehouse", "name"),
}
_REFERENCING_TABLES = (
    "sales_invoice",
    "sales_invoice_item",
    "sales_order",
    "sales_order_item",
    "stock_ledger_entry",
)


def find_unknown_references(staging: Staging) -> DataFrame:
    """List each unknown customer, item or warehouse in the raw sales and stock tables, with its row count.

    ``suggestion`` is the master key that differs only in case, leading or trailing whitespace or
    byte-order marks, if there is exactly one.
    """
    master_keys = union_all(
        staging.raw(master).selectExpr(
            f"'{master}' AS master", f"{key_column} AS reference"
        )
        for master, (_, key_column) in _MASTER_KEY_COLUMNS.items()
    )
    references = union_all(
        _unpivot_references(staging.raw(table)) for table in _REFERENCING_TABLES
    ).dropna()
    reference_counts = references.groupBy("master", "reference").agg(
        F.count("*").alias("row_count")
    )
    unmatched_df = lookup_join(
        reference_counts, master_keys.distinct(), ["master", "reference"], "left_anti"
    )

    normalised_key = folded("reference").alias("spelling")
    unique_match = F.expr(
        "if(min(reference) = max(reference), min(reference), NULL) AS suggestion"
    )
    candidates = master_keys.groupBy(normalised_key, "master").agg(unique_match)
    return lookup_join(
        unmatched_df.select("*", normalised_key), candidates, ["spelling", "master"]
    ).drop("spelling")


def _unpivot_references(df: DataFrame) -> DataFrame:
    pairs = [
        f"'{master}', {fk_column}"
        for master, (fk_column, _) in _MASTER_KEY_COLUMNS.items()
        if fk_column in df.columns
    ]
    return df.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (master, reference)"
    )
