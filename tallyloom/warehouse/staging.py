"""The staging layer: raw documents filtered to valid records, with columns renamed and typed."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup_join, union_all
from tallyloom.sources import TableSource
from tallyloom.sources.export import EXPORT_MAPPINGS, ExportSource, explode_children
from tallyloom.sources.folder import TableFolder
from tallyloom.sources.schemas import conform_to_raw_schema
from tallyloom.warehouse.rules import (
    ColumnResolver,
    StagingRule,
    is_active_bom,
    is_truthy,
    is_live_job_card,
    staging_rules,
)


def apply_rule(raw_df: DataFrame, rule: StagingRule, *extra_columns: str) -> DataFrame:
    """Validate, filter and rename a raw batch or streaming DataFrame, passing ``extra_columns`` through."""
    df = conform_to_raw_schema(raw_df, rule.raw)
    if rule.keep:
        df = df.filter(rule.keep(F.col))
    return df.selectExpr(
        *(f"{source} AS {name}" for name, source in rule.columns.items()),
        *extra_columns,
    )


class Staging:
    """Staging tables exposed as lazy views over any source of flat raw tables."""

    def __init__(
        self, source: TableSource, rules: Mapping[str, StagingRule] | None = None
    ) -> None:
        self.spark = source.spark
        self.source = source
        self.rules = rules or staging_rules()

    def raw(self, name: str) -> DataFrame:
        """Read a raw table and conform it to its declared schema."""
        return conform_to_raw_schema(self.source.read(name), name)

    def read(self, name: str) -> DataFrame:
        """Read a staging table, dropping orphan rows whose parent is not staged."""
        df = self.whatever_owner(name)
        parent = self.rules[name].owner
        if parent is None:
            return df
        parent_keys_df = self.read(parent.table).selectExpr(
            f"{self.rules[parent.table].id} AS {parent.via}"
        )
        return lookup_join(df, parent_keys_df, parent.via, "left_semi").selectExpr(
            *df.columns
        )

    def whatever_owner(self, name: str) -> DataFrame:
        """Apply a table's staging rule without checking that each row's parent (header or customer) is staged."""
        rule = self.rules[name]
        return apply_rule(self.source.read(rule.raw), rule)

    def unjoined(self, name: str) -> DataFrame:
        """Read a staging table that may still contain orphan rows, for callers that join to the parent."""
        return self.whatever_owner(name)

    def recorded_rows(self, name: str) -> int | None:
        """Return the row count recorded when a staging table was written, or None if it is not stored."""
        return None

    def layers(self, name: str, *columns: str) -> DataFrame:
        """Return rows flagged ``in_raw`` and ``in_staging`` for per-layer counts. Staged rows include ``columns``."""
        rule = self.rules[name]
        df = self.raw(rule.raw).withColumn(
            "in_staging", rule.keep(F.col) if rule.keep else F.lit(True)
        )
        if parent := rule.owner:
            parent_keys_df = self.read(parent.table).selectExpr(
                f"{self.rules[parent.table].id} AS _owner", "true AS _owned"
            )
            df = lookup_join(
                df.withColumn("_owner", F.expr(rule.columns[parent.via])),
                parent_keys_df,
                "_owner",
            )
            df = df.withColumn("in_staging", F.expr("in_staging AND _owned"))
        return df.selectExpr(
            "true AS in_raw",
            "in_staging",
            *(f"{rule.columns[column]} AS {column}" for column in columns),
        )

    def lines_with_header(self, name: str, **header_columns: str) -> DataFrame:
        """Join staged lines to their header, adding the columns given as ``alias="staged column"``."""
        parent = self.rules[name].owner
        header_exprs = (
            f"{column} AS {alias}" for alias, column in header_columns.items()
        )
        return lookup_join(
            self.unjoined(name),
            self.read(parent.table).selectExpr(parent.via, *header_exprs),
            parent.via,
            "inner",
        )

    def work_orders_with_counts(self) -> DataFrame:
        """Return staged work orders with ``job_card_count`` and ``material_item_count`` added."""
        orders_df = self.read("stg_work_order")
        for table, count_col in (
            ("stg_job_card", "job_card_count"),
            ("stg_work_order_item", "material_item_count"),
        ):
            counts_df = (
                self.unjoined(table)
                .groupBy("work_order_id")
                .agg(F.count("*").alias(count_col))
            )
            orders_df = orders_df.join(counts_df, "work_order_id", "left").fillna(
                0, count_col
            )
        return orders_df

    def items_with_bom_flag(self) -> DataFrame:
        """Return staged items with ``has_active_bom``, true if the default bill of materials is active."""
        default_boms_df = (
            self.read("stg_bom")
            .filter("is_default")
            .selectExpr("item_id", "true AS has_active_bom")
            .distinct()
        )
        return (
            self.read("stg_item")
            .join(default_boms_df, "item_id", "left")
            .fillna(False, "has_active_bom")
        )


class StoredStaging(Staging):
    """Staging tables materialized by a previous load."""

    def __init__(
        self,
        source: TableSource,
        folder: TableFolder,
        rules: Mapping[str, StagingRule] | None = None,
    ):
        super().__init__(source, rules)
        self._stored = folder

    def read(self, name: str) -> DataFrame:
        return self._stored.read(name)

    def unjoined(self, name: str) -> DataFrame:
        return self._stored.read(name)

    def recorded_rows(self, name: str) -> int:
        return self._stored.row_count(name)

    def layers(self, name: str, *columns: str) -> DataFrame:
        raw_df = self.raw(self.rules[name].raw).selectExpr("true AS in_raw")
        return union_all(
            [raw_df, self.read(name).selectExpr("true AS in_staging", *columns)]
        )


class ExportStaging(Staging):
    """Staging over an export. Nested child records are read from their parent document to avoid a join."""

    source: ExportSource

    def read(self, name: str) -> DataFrame:
        rule = self.rules[name]
        return (
            self.lines_with_header(name)
            if rule.owner and EXPORT_MAPPINGS[rule.raw].children
            else super().read(name)
        )

    def lines_with_header(self, name: str, **header_columns: str) -> DataFrame:
        rule = self.rules[name]
        mapping = EXPORT_MAPPINGS[rule.raw]
        if not mapping.children:
            return super().lines_with_header(name, **header_columns)
        header_rule = self.rules[rule.owner.table]
        documents_df = conform_to_raw_schema(
            self.source.documents(rule.raw), header_rule.raw
        ).filter(header_rule.keep(F.col))
        header_exprs = {
            alias: header_rule.columns[column]
            for alias, column in header_columns.items()
        }
        return apply_rule(
            explode_children(documents_df, mapping, header_exprs), rule, *header_exprs
        )

    def work_orders_with_counts(self) -> DataFrame:
        count_columns = {
            "job_card_count": _count_children(
                "job_cards", is_live_job_card, "docstatus"
            ),
            "material_item_count": F.zeroifnull(
                F.array_size("materials.required_qty")
            ).cast("bigint"),
        }
        documents_df = self.source.documents("work_order").withColumns(count_columns)
        return apply_rule(documents_df, self.rules["stg_work_order"], *count_columns)

    def items_with_bom_flag(self) -> DataFrame:
        def is_active_default(field: ColumnResolver) -> Column:
            return is_active_bom(field) & is_truthy(field("is_default"))

        default_bom_count = _count_children(
            "boms", is_active_default, "docstatus", "is_active", "is_default"
        )
        documents_df = self.source.documents("item").withColumn(
            "has_active_bom", default_bom_count > 0
        )
        return apply_rule(documents_df, self.rules["stg_item"], "has_active_bom")


def _count_children(
    array_col: str, predicate: Callable[[ColumnResolver], Column], *fields: str
) -> Column:
    """Count the array elements matching ``predicate``. Listing the ``fields`` it reads enables nested schema pruning."""
    pruned_array = F.arrays_zip(
        *(F.col(f"{array_col}.{name}").alias(name) for name in fields)
    )
    return F.zeroifnull(
        F.array_size(F.filter(pruned_array, lambda child: predicate(child.getField)))
    ).cast("bigint")
