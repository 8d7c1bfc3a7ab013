"""Entry points for running data quality checks on the export or stored warehouse at ``path``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.joins import union_all
from tallyloom.parallel import for_each_table
from tallyloom.quality import (
    duplicates,
    keys,
    load,
    readiness,
    reconciliation,
    references,
)
from tallyloom.warehouse import tables
from tallyloom.warehouse.storage import open_mart, open_staging


def validate_warehouse_load(spark: SparkSession, path: str) -> DataFrame:
    """Reconcile row counts across layers, check the invoice fact's keys and print ten-row samples of two facts."""
    mart = open_mart(spark, path)
    for name, sample in for_each_table(
        spark,
        load.SAMPLE_QUERIES,
        lambda name: load.SAMPLE_QUERIES[name](mart).toArrow(),
    ).items():
        print(name.replace("_", " ").capitalize())
        spark.createDataFrame(sample).show(truncate=False)
    return load.validate_load(mart)


def validate_readiness_facts(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """Run the row-count and consistency checks on the five readiness snapshots."""
    mart = open_mart(spark, path, as_of)
    return readiness.validate_readiness(
        for_each_table(spark, tables.READINESS_FACTS, mart.linked)
    )


def check_unique_keys(spark: SparkSession, path: str) -> DataFrame:
    """Count null and duplicate values in every declared key."""
    return keys.check_unique_keys(keys.get_declared_keys(open_mart(spark, path)))


def check_orphan_keys(spark: SparkSession, path: str) -> DataFrame:
    """Count fact rows with no match in the customer, item, warehouse or date dimension."""
    return keys.check_orphan_keys(open_mart(spark, path))


def unknown_references(spark: SparkSession, path: str) -> DataFrame:
    """List referenced customers, items and warehouses missing from master data, with suggested corrections."""
    return references.find_unknown_references(open_staging(spark, path))


def duplicate_ledger_entries(spark: SparkSession, path: str) -> DataFrame:
    """List ledger entries duplicated under a different id, which are double-counted in every stock flow."""
    return duplicates.find_duplicate_entries(
        open_staging(spark, path).read("stg_stock_ledger")
    )


def header_line_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """List invoices and orders whose header and lines do not reconcile."""
    staging = open_staging(spark, path)
    return union_all(
        reconciliation.reconcile_documents(
            staging.raw(f"sales_{doc_type}"), staging.raw(f"sales_{doc_type}_item")
        ).selectExpr(f"'{doc_type}' AS kind", "*")
        for doc_type in ("invoice", "order")
    )


def delivery_billing_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """List the goods that were delivered but not billed, or billed but not delivered."""
    staging = open_staging(spark, path)
    lines = staging.lines_with_header("stg_sales_invoice_item", is_return="is_return")
    return reconciliation.reconcile_deliveries(staging.read("stg_stock_ledger"), lines)


def sample_invoice_facts(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` invoice lines by id, with display names."""
    return load.sample_invoice_facts(open_mart(spark, path), n)


def sample_stock_facts(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` stock movements by id, with display names."""
    return load.sample_stock_facts(open_mart(spark, path), n)
