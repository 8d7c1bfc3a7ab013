"""Mart tables derived from staging. Loads persist them, and reports on an export query them directly."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from tallyloom.functions.dates import DEFAULT_CALENDAR, Period
from tallyloom.operators.joins import (
    get_broadcast_threshold,
    prevent_oversized_broadcast,
    lookup_join,
)
from tallyloom.operators.numbering import RowNumberer
from tallyloom.operators.sizes import TableSize
from tallyloom.parallel import for_each_table, once_per_table
from tallyloom.sources.folder import TableFolder
from tallyloom.sources.scratch import materialize
from tallyloom.warehouse import dimensions, facts, readiness, tables
from tallyloom.warehouse.mart import Mart, deduplicate_dimension
from tallyloom.warehouse.staging import Staging
from tallyloom.warehouse.tables import MART_TABLES, ForeignKey


class _SalesFactSpec(NamedTuple):
    """A sales fact's staging tables and its line-level and document-level builders."""

    lines: str
    headers: str
    per_line: Callable[[DataFrame, DataFrame, Period], DataFrame]
    per_document: Callable[[DataFrame, DataFrame], DataFrame]

    def inputs(self, staging: Staging) -> tuple[DataFrame, DataFrame]:
        return staging.unjoined(self.lines), staging.read(self.headers)


_SALES_FACTS = {
    tables.ORDER_LINES: _SalesFactSpec(
        "stg_sales_order_item",
        "stg_sales_order",
        facts.fact_sales_order_line,
        facts.order_totals,
    ),
    tables.INVOICE_LINES: _SalesFactSpec(
        "stg_sales_invoice_item",
        "stg_sales_invoice",
        facts.fact_sales_invoice_line,
        facts.invoice_totals,
    ),
}

# Tables with surrogate keys that map one-to-one to a staging table, so they can be counted without running their joins.
_ONE_TO_ONE_SOURCES = {
    tables.DIM_CUSTOMER: "stg_customer",
    tables.DIM_ITEM: "stg_item",
    tables.DIM_ITEM_ATTRIBUTE: "stg_item_variant_attribute",
    tables.DIM_WAREHOUSE: "stg_warehouse",
    tables.ORDER_LINES: "stg_sales_order_item",
    tables.INVOICE_LINES: "stg_sales_invoice_item",
    tables.MOVEMENTS: "stg_stock_ledger",
    tables.ITEM_READINESS: "stg_item",
    tables.WORK_ORDER_READINESS: "stg_work_order",
}

# For each table with a surrogate key, the staging table used to estimate its id distribution.
_DISTRIBUTION_SOURCES = _ONE_TO_ONE_SOURCES | {
    tables.ORDER_READINESS: "stg_sales_order",
    tables.PURCHASE_READINESS: "stg_purchase_order_item",
}


class DerivedMart(Mart):
    """A mart of lazy views over staging. Facts look up dimension keys in ``stored_dimensions`` if it is given."""

    def __init__(
        self,
        staging: Staging,
        as_of: date,
        calendar: Period = DEFAULT_CALENDAR,
        stored_dimensions: TableFolder | None = None,
    ) -> None:
        super().__init__(staging, as_of, calendar)
        self._stored_dimensions = stored_dimensions
        self._dimension = once_per_table(self._keyed_dimension)
        self._keys = once_per_table(self._key_tables)
        self._numbering = once_per_table(self._count)

    def prepare(self, name: str) -> None:
        """Precompute the row counts needed to assign surrogate keys. The dimensions need not exist yet."""
        self._numbering(name)

    def rows(self, name: str) -> DataFrame:
        if fact := _SALES_FACTS.get(name):
            return fact.per_line(*fact.inputs(self.staging), self.calendar)
        return _OTHER_TABLE_BUILDERS[name](self)

    def document_sums(self, name: str) -> DataFrame:
        fact = _SALES_FACTS[name]
        return fact.per_document(*fact.inputs(self.staging))

    def linked(
        self, name: str, condense: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        lookups = self._dimension_keys(name)
        if condense is None:
            return self._with_keys(name, lookups)
        # Only the item join can be deferred: a code has at most one key, while duplicate ids fan out the other joins.
        item_lookup_df = lookups.pop(tables.ITEM_FK)
        return lookup_join(
            condense(self._with_keys(name, lookups)), item_lookup_df, tables.ITEM_FK.via
        )

    def table(self, name: str) -> DataFrame:
        spec = MART_TABLES[name]
        joined_df = self.linked(name)
        large_fks = [
            fk for fk in spec.links if fk != tables.CUSTOMER_FK and self._is_large(fk)
        ]
        if name not in tables.TRANSACTION_FACTS or not large_fks:
            return self._numbered(name, joined_df)
        # Join lookups too large to broadcast during row numbering, to avoid shuffling the fact once per lookup.
        lookups = self._dimension_keys(name)
        deferred_lookups = {fk.via: lookups.pop(fk) for fk in large_fks}
        numbered_df = self._numbering(name).apply(
            self._with_keys(name, lookups), spec.key, deferred_lookups
        )
        return numbered_df.select(spec.key, *joined_df.columns)

    def own_keys(self, name: str) -> DataFrame:
        return (
            self._dimension(name)[0]
            if _get_foreign_keys_to(name)
            else self._numbered(name, self.rows(name))
        )

    def layers(self, name: str, staging_table: str, *columns: str) -> DataFrame:
        return self.staging.layers(staging_table, *columns).selectExpr(
            "*", "in_staging AS in_mart"
        )

    def _with_keys(
        self, name: str, lookups: Mapping[ForeignKey, DataFrame]
    ) -> DataFrame:
        spec, pending = MART_TABLES[name], dict(lookups)
        if fact := _SALES_FACTS.get(name):
            # Look up the customer key on the headers, which have fewer rows than the lines.
            lines, headers = fact.inputs(self.staging)
            df = fact.per_line(
                lines,
                lookup_join(headers, pending.pop(tables.CUSTOMER_FK), "customer"),
                self.calendar,
            )
        else:
            df = self.rows(name)
        for fk, lookup_df in pending.items():
            df = lookup_join(df, lookup_df, fk.via)
        key_columns = [fk.key for fk in lookups]
        reordered_df = df.selectExpr(*dict.fromkeys([*key_columns, *df.columns]))
        return (
            reordered_df
            if spec.unmatched is None
            else reordered_df.fillna(spec.unmatched, key_columns)
        )

    def _numbered(self, name: str, df: DataFrame) -> DataFrame:
        numberer = self._numbering(name)
        return numberer.apply(df, MART_TABLES[name].key) if numberer else df

    def _keyed_dimension(self, name: str) -> tuple[DataFrame, TableSize]:
        """Return a dimension for key lookups, and its size. If not stored, it is materialized once for all facts."""
        if folder := self._stored_dimensions:
            return folder.read(name), folder.size(name)
        lookup_columns = (
            column
            for fk in _get_foreign_keys_to(name)
            for column in (fk.member, *fk.labels)
        )
        df = self._numbered(
            name,
            self.rows(name).select(
                *dict.fromkeys([*MART_TABLES[name].order, *lookup_columns])
            ),
        )
        observation = Observation()
        return materialize(
            df.observe(observation, *TableSize.metrics(df))
        ), TableSize.observed(observation)

    def _key_tables(self, name: str) -> dict[ForeignKey, DataFrame]:
        """Build a lookup per foreign key to a dimension. Facts share these plans, so a query shuffles each once."""
        dimension_df, size = self._dimension(name)
        return {
            fk: prevent_oversized_broadcast(
                deduplicate_dimension(dimension_df, fk, fk.key, *fk.labels),
                _estimate_lookup_bytes(fk, size),
            )
            for fk in set(_get_foreign_keys_to(name))
        }

    def _dimension_keys(self, name: str) -> dict[ForeignKey, DataFrame]:
        foreign_keys = MART_TABLES[name].links
        lookups_by_dimension = for_each_table(
            self.spark, [fk.dimension for fk in foreign_keys], self._keys
        )
        return {fk: lookups_by_dimension[fk.dimension][fk] for fk in foreign_keys}

    def _is_large(self, fk: ForeignKey) -> bool:
        _, size = self._dimension(fk.dimension)
        return _estimate_lookup_bytes(fk, size) > get_broadcast_threshold(self.spark)

    def _count(self, name: str) -> RowNumberer | None:
        sort_keys = MART_TABLES[name].order
        if not sort_keys:
            return None
        source = _DISTRIBUTION_SOURCES[name]
        df = (
            self.staging.read(source)
            if name in _ONE_TO_ONE_SOURCES
            else self.rows(name)
        )
        # Transaction fact tasks may also have to hold key lookups, in which case they get half as many rows.
        split_factor = 2 if name in tables.TRANSACTION_FACTS else 1
        return RowNumberer(
            df,
            sort_keys,
            self.staging.unjoined(source),
            self.staging.recorded_rows(source),
            split_factor,
        )


def _estimate_lookup_bytes(fk: ForeignKey, size: TableSize) -> int:
    return size.in_bytes({fk.member, fk.key, *fk.labels})


def _get_foreign_keys_to(name: str) -> list[ForeignKey]:
    return [
        fk for spec in MART_TABLES.values() for fk in spec.links if fk.dimension == name
    ]


def _build_material_shortage(mart: Mart) -> DataFrame:
    items = mart.items(
        "item_name", "item_group", "brand", "is_stock", "is_sales", "is_purchase"
    )
    return readiness.fact_material_shortage(
        mart.staging.read("stg_stock_ledger"), items
    )


def _build_order_readiness(mart: Mart) -> DataFrame:
    lines, orders = _SALES_FACTS[tables.ORDER_LINES].inputs(mart.staging)
    return readiness.fact_sales_order_readiness(
        orders, lines, mart.as_of, mart.calendar
    )


def _build_item_readiness(mart: Mart) -> DataFrame:
    staging = mart.staging
    return readiness.fact_item_master_readiness(
        staging.items_with_bom_flag(), staging.read("stg_sales_order_item")
    )


def _build_work_order_readiness(mart: Mart) -> DataFrame:
    return readiness.fact_work_order_readiness(
        mart.staging.work_orders_with_counts(), mart.as_of
    )


def _build_purchase_readiness(mart: Mart) -> DataFrame:
    lines = mart.staging.lines_with_header(
        "stg_purchase_order_item",
        supplier="supplier",
        company="company",
        po_status="status",
        po_date="transaction_date",
        po_expected_delivery_date="expected_delivery_date",
    )
    return readiness.fact_purchase_readiness(lines, mart.as_of)


_OTHER_TABLE_BUILDERS: dict[str, Callable[[Mart], DataFrame]] = {
    tables.DIM_DATE: lambda mart: dimensions.dim_date(mart.spark, mart.calendar),
    tables.DIM_CUSTOMER: lambda mart: dimensions.dim_customer(
        mart.staging.read("stg_customer")
    ),
    tables.DIM_ITEM: lambda mart: dimensions.dim_item(mart.staging.read("stg_item")),
    tables.DIM_ITEM_ATTRIBUTE: lambda mart: dimensions.dim_item_attribute(
        mart.staging.read("stg_item_variant_attribute")
    ),
    tables.DIM_WAREHOUSE: lambda mart: dimensions.dim_warehouse(
        mart.staging.read("stg_warehouse")
    ),
    tables.MOVEMENTS: lambda mart: facts.fact_stock_movement(
        mart.staging.read("stg_stock_ledger"), mart.calendar
    ),
    tables.SHORTAGES: _build_material_shortage,
    tables.ORDER_READINESS: _build_order_readiness,
    tables.ITEM_READINESS: _build_item_readiness,
    tables.WORK_ORDER_READINESS: _build_work_order_readiness,
    tables.PURCHASE_READINESS: _build_purchase_readiness,
}
