"""Item master reports on the readiness snapshot and variant families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import count_or_null, share
from tallyloom.functions.columns import alias_columns
from tallyloom.operators.hierarchy import find_roots
from tallyloom.operators.joins import lookup_join, union_all

_COMPLETE_CONDITION = "readiness_status = 'COMPLETE'"
_INCOMPLETE_CONDITION = "readiness_status = 'INCOMPLETE'"
_ACTIVE_CONDITION = "is_sales_item OR is_stock_item"
_SOLD_WITHOUT_BRAND_CONDITION = (
    "is_sales_item AND has_recent_sales_activity AND NOT has_brand"
)
_ITEM_COLUMNS = ("item_id", "item_code", "item_name")
_SCORE_COLUMNS = ("sales_readiness_score", "stock_readiness_score")


def item_completeness_summary(items: DataFrame) -> DataFrame:
    """Summarise completeness and missing BOMs for ``all`` items and for ``active`` (sales or stock) items."""
    scoped_items = items.selectExpr(
        "*",
        f"explode(if({_ACTIVE_CONDITION}, array('all', 'active'), array('all'))) AS scope",
    )
    scopes = items.sparkSession.sql("SELECT explode(array('all', 'active')) AS scope")
    count_aggs = _completeness_aggs(
        F.count_if(F.expr(_COMPLETE_CONDITION)),
        F.count_if(F.expr(_INCOMPLETE_CONDITION)),
    )
    return (
        union_all([scoped_items, scopes])
        .groupBy("scope")
        .agg(*count_aggs, *_missing_bom_aggs())
    )


def active_item_completeness(items: DataFrame) -> DataFrame:
    """Summarise completeness for sales or stock items only. Zero counts are returned as null."""
    count_aggs = _completeness_aggs(
        count_or_null(F.expr(_COMPLETE_CONDITION)),
        count_or_null(F.expr(_INCOMPLETE_CONDITION)),
    )
    return items.filter(_ACTIVE_CONDITION).agg(*count_aggs)


def missing_bom_summary(items: DataFrame) -> DataFrame:
    """Count the stocked or ordered items that have no active bill of materials (BOM)."""
    return items.agg(
        F.lit("Items Without Active BOM").alias("report"), *_missing_bom_aggs()
    )


def incomplete_items(items: DataFrame) -> DataFrame:
    """Return incomplete items in ascending order of sales readiness score, then stock readiness score."""
    return (
        items.filter(_INCOMPLETE_CONDITION)
        .select(*_ITEM_COLUMNS, "readiness_status", *_SCORE_COLUMNS)
        .orderBy(*_SCORE_COLUMNS, "item_id")
    )


def sold_items_missing_brand(items: DataFrame) -> DataFrame:
    """Return sales items that have been ordered but have no brand, sorted by item code."""
    return (
        items.filter(_SOLD_WITHOUT_BRAND_CONDITION)
        .select(*_ITEM_COLUMNS, "sales_readiness_score")
        .orderBy("item_code", "item_id")
    )


def item_master_worklist(items: DataFrame) -> DataFrame:
    """Return items that are incomplete or sold without a brand, with a flag for each issue, lowest scores first."""
    flag_exprs = (
        f"{_INCOMPLETE_CONDITION} AS is_incomplete",
        f"{_SOLD_WITHOUT_BRAND_CONDITION} AS sold_without_brand",
    )
    flagged_items = items.selectExpr(
        *_ITEM_COLUMNS, *flag_exprs, *_SCORE_COLUMNS
    ).filter("is_incomplete OR sold_without_brand")
    return flagged_items.orderBy(*_SCORE_COLUMNS, "item_id")


def variant_families(raw_items: DataFrame) -> DataFrame:
    """Resolve each item to the root template of its ``variant_of`` hierarchy, or null if there is a cycle."""
    roots_df = find_roots(raw_items.selectExpr("name AS node", "variant_of AS parent"))
    families_df = lookup_join(
        roots_df,
        roots_df.groupBy("root").agg(F.count("*").alias("family_size")),
        "root",
    )
    return families_df.selectExpr(
        "node AS item_id", "root AS root_id", "depth", "family_size"
    )


def _completeness_aggs(
    complete_count: Column, incomplete_count: Column
) -> list[Column]:
    pct_complete = share(complete_count, F.count("readiness_status"))
    return alias_columns(
        complete_items=complete_count,
        incomplete_items=incomplete_count,
        pct_complete=pct_complete,
    )


def _missing_bom_aggs() -> list[Column]:
    missing_bom = ~F.col("has_active_bom")
    is_stock_item = F.col("is_stock_item")
    has_sales = F.col("has_recent_sales_activity")
    return alias_columns(
        items_without_bom=F.count_if(missing_bom & (is_stock_item | has_sales)),
        stock_items_without_bom=F.count_if(missing_bom & is_stock_item),
        with_recent_sales=F.count_if(missing_bom & has_sales),
    )
