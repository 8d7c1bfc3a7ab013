"""Load-level validation: row counts per layer, key cardinality, samples and freshness."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup_join, union_all
from tallyloom.quality import FAIL, PASS
from tallyloom.warehouse import tables
from tallyloom.warehouse.mart import Mart
from tallyloom.warehouse.staging import Staging

DOCUMENT_TABLES = {
    "Sales Invoices": "stg_sales_invoice",
    "Sales Orders": "stg_sales_order",
}
MASTER_TABLES = {
    "Customers": ("stg_customer", tables.CUSTOMER_FK),
    "Items": ("stg_item", tables.ITEM_FK),
    "Warehouses": ("stg_warehouse", tables.WAREHOUSE_FK),
}


def validate_load(mart: Mart, written: Mapping[str, int] | None = None) -> DataFrame:
    """Report row counts with the submitted-document and key cardinality checks, computing each count once.

    A load can pass its per-table output row counts as ``written`` to avoid recounting the ledger and
    the order lines. Checks that can fail always read their tables.
    """
    return union_all(
        [
            _build_master_data_report(mart),
            _build_document_report(mart.staging),
            _build_ledger_report(mart, written),
            _build_order_line_report(mart, written),
        ]
    )


def count_rows_by_layer(mart: Mart) -> DataFrame:
    """Count the rows of each main entity in the raw, staging and mart layers."""
    return (
        validate_load(mart)
        .filter("status IS NULL")
        .select("section", "entity", "row_count")
    )


def check_submitted(staging: Staging) -> DataFrame:
    """Check that staging contains at least one submitted invoice and one submitted order."""
    return (
        _build_document_report(staging).filter("status IS NOT NULL").drop("dim_count")
    )


def check_key_cardinality(mart: Mart) -> DataFrame:
    """Check that the invoice fact has no more distinct keys for a dimension than that dimension has rows."""
    return _build_master_data_report(mart).filter("status IS NOT NULL")


def sample_invoice_facts(mart: Mart, n: int = 10) -> DataFrame:
    """Return the first ``n`` invoice lines by id, with display names, for manual inspection."""
    lines = _sample_with_display_names(mart, tables.INVOICE_LINES, "item_id", n)
    name_columns = ("customer_name", "item_name", "warehouse_name")
    return lines.select(
        "item_id",
        "invoice_id",
        *name_columns,
        "full_date",
        "qty",
        "net_amount",
        "is_return",
    )


def sample_stock_facts(mart: Mart, n: int = 10) -> DataFrame:
    """Return the first ``n`` stock movements by id, with display names, for manual inspection."""
    movements = _sample_with_display_names(mart, tables.MOVEMENTS, "entry_id", n)
    detail_columns = (
        "movement_type",
        "actual_qty",
        "valuation_rate",
        "stock_value_difference",
    )
    return movements.select(
        "entry_id", "item_name", "warehouse_name", "full_date", *detail_columns
    )


SAMPLE_QUERIES = {
    "first_invoice_lines": sample_invoice_facts,
    "first_stock_movements": sample_stock_facts,
}


def get_load_freshness(stored_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and latest load time (null if the table is empty or has no load time)."""

    def get_table_freshness(name: str, df: DataFrame) -> DataFrame:
        load_time = (
            tables.LOAD_TIME_COL
            if tables.LOAD_TIME_COL in df.columns
            else "cast(NULL AS timestamp_ntz)"
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"max({load_time}) AS last_load",
        )

    return union_all(
        get_table_freshness(name, df) for name, df in stored_tables.items()
    )


def item_match_summary(mart: Mart) -> DataFrame:
    """Return each mart table's row count and, for facts, the number of rows with an unmatched item key."""

    def summarise_table(name: str) -> DataFrame:
        df = mart.table(name)
        is_unmatched = (
            "item_key IS NULL OR item_key < 0" if "item_key" in df.columns else "false"
        )
        unmatched_count = (
            f"count_if({is_unmatched})" if name in tables.FACTS else "bigint(NULL)"
        )
        agg_exprs = (
            "count(*) AS row_count",
            f"{unmatched_count} AS unmatched_item_rows",
        )
        return df.selectExpr(f"'{name}' AS table_name", *agg_exprs)

    return union_all(map(summarise_table, tables.MART_TABLES))


def _build_document_report(staging: Staging) -> DataFrame:
    counts = union_all(
        _count_layer_flags(staging.layers(name), entity)
        for entity, name in DOCUMENT_TABLES.items()
    )
    return _build_report(
        counts,
        _build_report_row("Submitted Check", "in_staging", passed="in_staging > 0"),
    )


def _build_ledger_report(mart: Mart, written: Mapping[str, int] | None) -> DataFrame:
    staging_table = "stg_stock_ledger"
    entity = "Stock Ledger"
    if written:
        raw_table = mart.staging.rules[staging_table].raw
        written_counts = _counts_to_df(
            mart.spark,
            in_raw=written[raw_table],
            in_staging=written[staging_table],
            in_mart=written[tables.MOVEMENTS],
        )
        counts = written_counts.withColumn("entity", F.lit(entity))
    else:
        counts = _count_layer_flags(
            mart.layers(tables.MOVEMENTS, staging_table), entity
        )
    return _build_report(
        counts, _build_report_row("Mart", "in_mart", entity="'Stock Movements'")
    )


def _build_order_line_report(
    mart: Mart, written: Mapping[str, int] | None
) -> DataFrame:
    if written:
        count_df = _counts_to_df(mart.spark, lines=written[tables.ORDER_LINES])
    else:
        count_df = mart.rows(tables.ORDER_LINES).selectExpr("count(*) AS lines")
    return count_df.select(
        F.inline(
            F.array(_build_report_row("Mart", "lines", entity="'Sales Order Lines'"))
        )
    )


def _build_master_data_report(mart: Mart) -> DataFrame:
    """Count master data rows and the invoice fact's references to them, using a union to avoid a join.

    A reference counts as resolved if the stored fact has a foreign key for it or the dimension contains it.
    """
    fact_df = mart.rows(tables.INVOICE_LINES)
    stack_args = ", ".join(
        f"'{entity}', {fk.via}, {fk.key if fk.key in fact_df.columns else 'NULL'} IS NOT NULL"
        for entity, (_, fk) in MASTER_TABLES.items()
    )
    fact_references = fact_df.selectExpr(
        f"stack({len(MASTER_TABLES)}, {stack_args}) AS (entity, member, has_key)",
        "true AS in_fact",
    )
    master_dfs = [
        mart.layers(fk.dimension, staging_table, fk.member).selectExpr(
            f"'{entity}' AS entity",
            f"{fk.member} AS member",
            "in_raw",
            "in_staging",
            "in_mart",
        )
        for entity, (staging_table, fk) in MASTER_TABLES.items()
    ]
    # A placeholder row keeps each master table in the report when all tables are empty.
    placeholders = mart.spark.sql(
        f"SELECT explode(array{tuple(MASTER_TABLES)}) AS entity"
    )
    flags = ("in_raw", "in_staging", "in_mart", "in_fact")
    grouped = union_all([fact_references, *master_dfs, placeholders]).groupBy(
        "entity", "member"
    )
    member_counts = grouped.agg(
        *(F.count_if(flag).alias(flag) for flag in (*flags, "has_key"))
    )
    counts = member_counts.groupBy("entity").agg(
        *(F.sum(flag).alias(flag) for flag in flags),
        F.expr(
            "count_if(in_fact > 0 AND has_key + in_mart > 0 AND member IS NOT NULL) AS keys"
        ),
    )
    # Every entity's in_fact equals the fact's row count, so report it for only one of them.
    line_count_row = _build_report_row(
        "Mart", "in_fact", entity="if(entity = 'Items', 'Sales Invoice Lines', NULL)"
    )
    fk_check_row = _build_report_row(
        "FK Integrity", "keys", dim_count="in_mart", passed="keys <= in_mart"
    )
    return _build_report(
        counts, _build_report_row("Mart", "in_mart"), fk_check_row, line_count_row
    ).filter("entity IS NOT NULL")


def _count_layer_flags(layer_flags: DataFrame, entity: str) -> DataFrame:
    return layer_flags.select(
        F.lit(entity).alias("entity"),
        *(F.count_if(flag).alias(flag) for flag in layer_flags.columns),
    )


def _counts_to_df(spark: SparkSession, **counts: int) -> DataFrame:
    return spark.sql(
        "SELECT "
        + ", ".join(f"bigint({count}) AS {name}" for name, count in counts.items())
    )


def _build_report(counts: DataFrame, *extra_rows: Column) -> DataFrame:
    """Expand each entity's counts into a raw count row, a staging count row and any ``extra_rows``."""
    layer_rows = _build_report_row("Raw Layer", "in_raw"), _build_report_row(
        "Staging", "in_staging"
    )
    return counts.select(F.inline(F.array(*layer_rows, *extra_rows)))


def _build_report_row(
    section: str,
    row_count: str,
    entity: str = "entity",
    dim_count: str = "NULL",
    passed: str = "NULL",
) -> Column:
    """Build a report row struct from SQL expressions over an entity's counts."""
    status = (
        f"CASE boolean({passed}) WHEN true THEN '{PASS}' WHEN false THEN '{FAIL}' END"
    )
    result_fields = f"{row_count} AS row_count, bigint({dim_count}) AS dim_count, {status} AS status"
    return F.expr(
        f"struct('{section}' AS section, {entity} AS entity, {result_fields})"
    )


def _sample_with_display_names(
    mart: Mart, fact: str, id_column: str, n: int
) -> DataFrame:
    layout = tables.MART_TABLES[fact]
    candidates = mart.rows(fact)
    if layout.key in candidates.columns:
        # A stored fact's surrogate keys follow id order, nulls last, so the scan can skip files with later ids.
        candidates = candidates.filter((F.col(layout.key) <= n) | F.isnull(id_column))
    # Computing the cutoff id first reads one column and lets the scan of the others skip nearly every file.
    cutoff_id = (
        candidates.select(id_column)
        .orderBy(id_column)
        .limit(n)
        .agg(F.max(id_column))
        .scalar()
    )
    sample_df = mart.rows(fact).filter(F.col(id_column) <= cutoff_id)
    for fk in layout.links:
        sample_df = lookup_join(
            sample_df,
            mart.members(fk, tables.DISPLAY_NAME_COLUMNS[fk.dimension]),
            fk.via,
        )
    return sample_df.withColumn(
        "full_date", F.when(F.isnotnull(layout.date_id), F.col(layout.date))
    ).orderBy(id_column)
