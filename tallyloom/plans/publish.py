"""Publish the mart to downstream consumers."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup_join
from tallyloom.parallel import for_each_table
from tallyloom.sources import TableSink
from tallyloom.sources.database import tables_at_once
from tallyloom.warehouse import tables
from tallyloom.warehouse.mart import Mart

SENSITIVE_COLUMNS = ("credit_limit", "email_id", "mobile_no")


def register_views(mart: Mart) -> None:
    """Register each mart table as a temporary view so ``spark.sql`` can query it by name."""
    for name in tables.MART_TABLES:
        mart.table(name).createOrReplaceTempView(name)


def publish_mart(
    mart: Mart,
    target: TableSink,
    table_names: Collection[str] = tuple(tables.MART_TABLES),
) -> dict[str, int]:
    """Copy mart tables to a sink, such as a BI database, and return their row counts."""
    return _copy_tables(mart, table_names, mart.table, target)


def publish_restricted(
    mart: Mart,
    target: TableSink,
    territories: Collection[str],
    excluded_columns: Collection[str] = SENSITIVE_COLUMNS,
) -> dict[str, int]:
    """Publish the customers in ``territories`` and their sales facts, dropping ``excluded_columns``.

    Rows are filtered by the customer's territory, not the document's. The owner of ``target`` handles access control.
    """
    customers = mart.rows(tables.DIM_CUSTOMER).filter(
        F.col("territory").isin(*territories)
    )
    allowed_customer_ids = customers.selectExpr("customer_id AS customer")
    restricted_tables = {tables.DIM_CUSTOMER: customers} | {
        name: lookup_join(
            mart.rows(name), allowed_customer_ids, "customer", "left_semi"
        )
        for name in (tables.INVOICE_LINES, tables.ORDER_LINES)
    }
    return _copy_tables(
        mart,
        restricted_tables,
        lambda name: restricted_tables[name].drop(*excluded_columns),
        target,
    )


def _copy_tables(
    mart: Mart,
    table_names: Collection[str],
    read_table: Callable[[str], DataFrame],
    target: TableSink,
) -> dict[str, int]:
    return for_each_table(
        mart.spark,
        table_names,
        lambda name: target.replace(name, read_table(name)),
        tables_at_once(target),
    )
