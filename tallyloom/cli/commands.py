"""CLI commands for operating a stored warehouse. Each returns a DataFrame to display."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import FailedChecksError
from tallyloom.functions.columns import quoted
from tallyloom.functions.dates import DEFAULT_CALENDAR, Period
from tallyloom.plans.build import build_mart
from tallyloom.plans.changes import CDC_TABLE_DOCTYPES, CdcMergedSource
from tallyloom.plans.extract import ingest_raw
from tallyloom.plans.publish import publish_mart, register_views
from tallyloom.plans.refresh import full_refresh, validate_mart
from tallyloom.plans.stage import compute_control_totals, write_staging
from tallyloom.quality.load import item_match_summary, get_load_freshness
from tallyloom.sources import TableSource
from tallyloom.sources.database import Database, spaced_table_names
from tallyloom.sources.export import ExportSource
from tallyloom.sources.folder import TableFolder
from tallyloom.sources.schemas import RAW_SCHEMAS
from tallyloom.sources.text_extract import TextExtractSource
from tallyloom.streaming.invoices import InvoiceLineFacts, InvoiceReplica
from tallyloom.streaming.job import FileFeed
from tallyloom.streaming.stock import StockBalances, WeeklyStockFlow
from tallyloom.warehouse.rules import CANCELLED_VALUES, staging_rules
from tallyloom.warehouse.staging import Staging, StoredStaging
from tallyloom.warehouse.storage import (
    BuildMetadata,
    WarehouseFolders,
    open_mart,
    open_staging,
)
from tallyloom.warehouse.tables import MART_TABLES

SourceKind = Literal["export", "json", "csv", "database"]


def refresh(
    spark: SparkSession,
    source: str,
    warehouse: str,
    kind: SourceKind = "export",
    as_of: date | None = None,
    calendar: Period = DEFAULT_CALENDAR,
    cancelled_marks: Sequence[str] = CANCELLED_VALUES,
    strict: bool = False,
) -> DataFrame:
    """Extract, stage, build and validate the whole warehouse, as of today by default.

    The source is a Parquet export, a directory of JSON or CSV extracts, or a database connection
    file. With ``--strict``, the command fails after the load completes if any check failed.
    """
    table_source = _open_source(spark, source, kind)
    rules = staging_rules(cancelled_marks)
    result = full_refresh(
        table_source, warehouse, as_of or date.today(), calendar=calendar, rules=rules
    )
    if strict and result.failed_checks:
        raise FailedChecksError(result.failed_checks)
    return item_match_summary(result.mart)


def extract(
    spark: SparkSession, source: str, warehouse: str, kind: SourceKind = "export"
) -> DataFrame:
    """Replace the raw layer with a cleaned copy of the source."""
    raw_layer = WarehouseFolders(spark, warehouse).raw
    ingest_raw(_open_source(spark, source, kind), raw_layer)
    return _get_table_freshness(raw_layer).drop("last_load")


def apply_changes(spark: SparkSession, changes: str, warehouse: str) -> DataFrame:
    """Merge a CDC feed into the raw invoices and customers without re-reading the source.

    Run ``stage`` and ``build`` afterwards to propagate the changes to all reports.
    """
    raw_layer = WarehouseFolders(spark, warehouse).raw
    ingest_raw(
        CdcMergedSource(raw_layer, spark.read.parquet(changes)),
        raw_layer,
        CDC_TABLE_DOCTYPES,
    )
    return _get_table_freshness(raw_layer).drop("last_load")


def stage(
    spark: SparkSession,
    warehouse: str,
    cancelled_marks: Sequence[str] = CANCELLED_VALUES,
) -> DataFrame:
    """Rebuild the staging layer from the stored raw layer."""
    folders = WarehouseFolders(spark, warehouse)
    rules = staging_rules(cancelled_marks)
    return compute_control_totals(
        write_staging(Staging(folders.raw, rules), folders.staging), rules
    )


def build(
    spark: SparkSession,
    warehouse: str,
    tables: Sequence[str] = (),
    as_of: date | None = None,
    calendar: Period | None = None,
    resume: bool = False,
) -> DataFrame:
    """Rebuild mart tables (all by default) from the stored staging layer.

    With ``--resume``, tables completed by the previous build are skipped. Resumed and partial builds
    default to the previous build's as-of date; a new full build defaults to today.
    """
    folders = WarehouseFolders(spark, warehouse)
    last_build = BuildMetadata.read(folders.mart)
    as_of = as_of or (
        last_build.as_of if last_build and (resume or tables) else date.today()
    )
    calendar = calendar or (last_build.calendar if last_build else DEFAULT_CALENDAR)
    staging = StoredStaging(folders.raw, folders.staging)
    build_mart(
        staging,
        folders.mart,
        as_of,
        names=tables or MART_TABLES,
        calendar=calendar,
        resume=resume,
    )
    return _get_table_freshness(folders.mart)


def validate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the warehouse's data quality checks, store the results, and fail if any check fails."""
    folders = WarehouseFolders(spark, warehouse)
    failed_checks = validate_mart(folders.open(), folders.validation)
    if failed_checks:
        raise FailedChecksError(failed_checks)
    return folders.validation.read("load_checks")


def status(spark: SparkSession, warehouse: str) -> DataFrame:
    """Show the size and latest load time of every fully written mart table."""
    return _get_table_freshness(WarehouseFolders(spark, warehouse).mart)


def superseded(spark: SparkSession, warehouse: str) -> DataFrame:
    """List directories from earlier loads, which can be deleted once they have no active readers."""
    folders = WarehouseFolders(spark, warehouse)
    layers = (folders.raw, folders.staging, folders.mart, folders.validation)
    return spark.createDataFrame(
        [(path,) for layer in layers for path in layer.superseded()], "directory string"
    )


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the mart tables."""
    register_views(WarehouseFolders(spark, warehouse).open())
    return spark.sql(statement)


def register(spark: SparkSession, warehouse: str, prefix: str = "") -> DataFrame:
    """Register each layer as a database in the cluster's catalog, for SQL clients and BI tools.

    Run this after each load so the catalog picks up new partitions.
    """
    WarehouseFolders(spark, warehouse).register(prefix)
    return spark.sql(f"SHOW TABLES IN {quoted(prefix + 'mart')}")


def publish(
    spark: SparkSession, warehouse: str, connection: str, tables: Sequence[str] = ()
) -> DataFrame:
    """Copy mart tables (all by default) to the database specified in a connection file."""
    mart = WarehouseFolders(spark, warehouse).open()
    row_counts = publish_mart(
        mart, _open_database(spark, connection), tables or MART_TABLES
    )
    return spark.createDataFrame(
        row_counts.items(), "table_name string, row_count bigint"
    )


def follow_invoices(
    spark: SparkSession,
    changes: str,
    snapshot: str,
    target: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain an invoice replica from an initial snapshot and a CDC stream."""
    job = InvoiceReplica(spark, target, interval)
    job.start(
        FileFeed(changes), open_staging(spark, snapshot).raw("sales_invoice")
    ).awaitTermination()
    return job.read()


def follow_invoice_lines(
    spark: SparkSession,
    headers: str,
    lines: str,
    target: str,
    interval: str | None = None,
) -> DataFrame:
    """Build invoice line facts from streams of invoice headers and lines."""
    job = InvoiceLineFacts(spark, target, interval)
    job.start(FileFeed(headers), FileFeed(lines)).awaitTermination()
    return job.read()


def follow_stock_balances(
    spark: SparkSession,
    ledger: str,
    target: str,
    interval: str | None = None,
    cancelled_marks: Sequence[str] = CANCELLED_VALUES,
) -> DataFrame:
    """Maintain stock balances from a stream of ledger entries."""
    job = StockBalances(spark, target, interval, cancelled_marks)
    job.start(FileFeed(ledger)).awaitTermination()
    return job.read()


def follow_stock_flow(
    spark: SparkSession,
    ledger: str,
    snapshot: str,
    target: str,
    interval: str | None = None,
    cancelled_marks: Sequence[str] = CANCELLED_VALUES,
) -> DataFrame:
    """Maintain weekly stock flow for a snapshot's warehouses from a stream of ledger entries."""
    job = WeeklyStockFlow(spark, target, interval, cancelled_marks)
    mart = open_mart(spark, snapshot)
    job.start(
        FileFeed(ledger), mart.warehouses("warehouse_name"), mart.calendar
    ).awaitTermination()
    return job.read()


COMMANDS = (
    refresh,
    extract,
    apply_changes,
    stage,
    build,
    validate,
    status,
    superseded,
    sql,
    register,
    publish,
    follow_invoices,
    follow_invoice_lines,
    follow_stock_balances,
    follow_stock_flow,
)


def _open_source(spark: SparkSession, source: str, kind: SourceKind) -> TableSource:
    if kind == "database":
        return _open_database(spark, source)
    return (
        ExportSource(spark, source)
        if kind == "export"
        else TextExtractSource(spark, source, kind)
    )


def _open_database(spark: SparkSession, connection: str) -> Database:
    """Create a ``Database`` from the fields in a JSON connection file, which keeps passwords off the command line.

    The file may set ``table_prefix`` instead of ``tables`` if the database uses the standard table naming convention.
    """
    settings = json.loads(Path(connection).read_text(encoding="utf-8"))
    if "table_prefix" in settings:
        settings["tables"] = spaced_table_names(
            RAW_SCHEMAS, settings.pop("table_prefix")
        )
    return Database(spark, **settings)


def _get_table_freshness(folder: TableFolder) -> DataFrame:
    return get_load_freshness(folder.read_all())
