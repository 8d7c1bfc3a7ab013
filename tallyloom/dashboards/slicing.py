"""Compute measures grouped by arbitrary fields and filtered by slicers.

A field is one of:

* a fact table column, such as ``company``;
* a dimension column: ``customer.territory``, ``item.brand``, ``warehouse.city`` or ``date.fiscal_year``;
* an item attribute, such as ``attribute.COLOUR``.

Only referenced dimensions are joined.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.dashboards.measures import MEASURES, Measure
from tallyloom.errors import UnknownNameError
from tallyloom.functions.columns import quoted
from tallyloom.functions.dates import DATE_ATTRIBUTES, Period
from tallyloom.operators.joins import lookup_join, union_all
from tallyloom.operators.subtotals import rollup_subtotals
from tallyloom.warehouse import tables
from tallyloom.warehouse.mart import Mart

_DIMENSION_TABLES = {
    "customer": tables.CUSTOMER_FK,
    "item": tables.ITEM_FK,
    "warehouse": tables.WAREHOUSE_FK,
}
_DOCUMENT_FIELDS = {"customer", "date", "company", "territory", "status", "is_return"}


@dataclass(frozen=True)
class Selection:
    """Filter criteria for fact rows.

    ``slicers`` maps fields to their allowed values, where None matches null. ``period`` filters on the
    fact table's date. Rows with no match in a dimension are assigned to its blank (null) member, or
    dropped if the dimension is listed in ``matched``.
    """

    slicers: Mapping[str, Collection[Any]] = field(default_factory=dict)
    period: Period | None = None
    matched: Collection[str] = ()

    @classmethod
    def parse(cls, text: str) -> Selection:
        """Parse a JSON object of slicers, with an optional ``period`` key in ``Period.parse`` format."""
        slicers = json.loads(text)
        period = slicers.pop("period", None)
        return cls(slicers, Period.parse(period) if period else None)

    def within(self, period: Period) -> Selection:
        """Return a copy with its date range intersected with ``period``."""
        current_period = self.period or period
        return replace(
            self,
            period=Period(
                max(current_period.first, period.first),
                min(current_period.last, period.last),
            ),
        )

    def with_history(self, calendar: Period) -> Selection:
        """Return a copy extended back to the start of the calendar, for values carried forward from earlier periods."""
        return replace(
            self, period=Period(calendar.first, self.within(calendar).period.last)
        )


SELECT_ALL = Selection()


def slice_measures(
    mart: Mart,
    measures: Sequence[str],
    group_by: Sequence[str] = (),
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return one row per combination of the ``group_by`` fields, with one column per measure.

    Measures from different fact tables are aggregated separately and then combined, so each field must
    apply to all of those tables. Grouping by an attribute counts a row under each of its item's values.
    """
    group_keys = [_quote_field_name(name) for name in group_by]
    # Join dimensions that only filter groups after the aggregation, to avoid joining every fact row.
    deferred_fks = {
        name: fk
        for name, fk in _DIMENSION_TABLES.items()
        if name in selection.matched and fk.via in group_by
    }
    pre_agg_selection = replace(
        selection, matched=set(selection.matched) - set(deferred_fks)
    )
    aggregated_dfs = [
        _select_measure_rows(mart, fact, names, group_by, pre_agg_selection)
        .groupBy(*group_keys)
        .agg(*_build_aggregates(names))
        for fact, names in _group_measures_by_fact(measures).items()
    ]
    result_df = aggregated_dfs[0]
    if len(aggregated_dfs) > 1:
        result_df = (
            union_all(aggregated_dfs)
            .groupBy(*group_keys)
            .agg(*(F.max(name).alias(name) for name in measures))
        )
    for fk in deferred_fks.values():
        result_df = lookup_join(result_df, mart.members(fk), fk.via, "left_semi")
    return result_df.select(*group_keys, *measures).toDF(
        *_get_output_names(group_by), *measures
    )


def rollup_measures(
    mart: Mart,
    measures: Sequence[str],
    levels: Sequence[str],
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Compute measures at every level of a hierarchy, with a ``depth`` column that is 0 for the grand total.

    If all measures are additive over the hierarchy, the fact table is pre-aggregated to the leaf level
    before the rollup. Otherwise each level is aggregated directly from the fact rows.
    """
    measures_by_fact = _group_measures_by_fact(measures)
    if len(measures_by_fact) > 1 or _get_dimension_columns("attribute", levels):
        return _rollup_by_level(mart, measures, levels, selection)
    fact_df, aggregates = _select_measure_rows(
        mart, next(iter(measures_by_fact)), measures, levels, selection
    ), _build_aggregates(measures)
    group_keys = [_quote_field_name(level) for level in levels]
    if all(
        _is_additive(MEASURES[name], level) for name in measures for level in levels
    ):
        fact_df = fact_df.groupBy(*group_keys).agg(*aggregates)
        aggregates = [
            F.sum(name).cast(fact_df.schema[name].dataType).alias(name)
            for name in measures
        ]
    rollup_df = rollup_subtotals(fact_df, group_keys, aggregates).toDF(
        "depth", *_get_output_names(levels), *measures
    )
    count_cols = [
        name
        for name, data_type in rollup_df.dtypes
        if name in measures and data_type == "bigint"
    ]
    return rollup_df.fillna(0, count_cols) if count_cols else rollup_df


def filter_fact_rows(
    mart: Mart, fact: str, selection: Selection, *, per_document: bool = False
) -> DataFrame:
    """Filter a transaction fact table by ``selection``. With ``per_document``, use document totals where possible."""
    return _join_and_filter_fact(mart, fact, (), (), selection, per_document)


def _is_additive(measure: Measure, level: str) -> bool:
    """Return whether a measure is additive over a hierarchy level.

    A measure that reads a dimension treats all unmatched keys as one blank member, which would be
    counted repeatedly when grouping by the fact table's own foreign key.
    """
    return _dimension(level) in measure.adds_up_over and (
        "." in level or not measure.fields
    )


def _rollup_by_level(
    mart: Mart, measures: Sequence[str], levels: Sequence[str], selection: Selection
) -> DataFrame:
    """Aggregate each level separately, so multi-valued attributes do not double-count rows at parent levels."""
    output_names = _get_output_names(levels)

    def aggregate_level(depth: int) -> DataFrame:
        level_df = slice_measures(mart, measures, levels[:depth], selection)
        return level_df.toDF(*output_names[:depth], *measures).withColumn(
            "depth", F.lit(depth)
        )

    return union_all(map(aggregate_level, range(len(levels) + 1))).select(
        "depth", *map(quoted, output_names), *measures
    )


def _select_measure_rows(
    mart: Mart,
    fact: str,
    measures: Sequence[str],
    group_by: Sequence[str],
    selection: Selection,
) -> DataFrame:
    """Return the filtered fact rows, with a column for every field used by the grouping or the measures."""
    measure_fields = [column for name in measures for column in MEASURES[name].fields]
    return _join_and_filter_fact(
        mart,
        fact,
        measure_fields,
        group_by,
        selection,
        not any(MEASURES[name].needs_lines for name in measures),
    )


def _join_and_filter_fact(
    mart: Mart,
    fact: str,
    measure_fields: Sequence[str],
    group_by: Sequence[str],
    selection: Selection,
    per_document: bool,
) -> DataFrame:
    fields = dict.fromkeys([*group_by, *selection.slicers, *measure_fields])
    used_dimensions = {*map(_dimension, fields), *selection.matched}
    table_spec = tables.MART_TABLES[fact]
    per_document = (
        per_document
        and used_dimensions <= _DOCUMENT_FIELDS
        and fact != tables.MOVEMENTS
    )
    fact_df = _read_fact(mart, fact, selection.period, per_document)

    for name in _get_dimension_columns("date", fields):
        if name in DATE_ATTRIBUTES:
            date_attribute = F.when(
                mart.calendar.covers(table_spec.date),
                DATE_ATTRIBUTES[name](table_spec.date),
            )
            fact_df = fact_df.withColumn(
                _flatten_field_name(f"date.{name}"), date_attribute
            )
    for dimension, fk in _DIMENSION_TABLES.items():
        if dimension in used_dimensions and fk in table_spec.links:
            dim_df = _read_dimension(mart, dimension, fields)
            # Join attributes to the item dimension first, so any number of attributes needs only one fact join.
            for attribute in (
                _get_dimension_columns("attribute", fields)
                if dimension == "item"
                else ()
            ):
                dim_df = dim_df.join(
                    _get_attribute_values(mart, attribute, group_by, selection),
                    fk.via,
                    "left",
                )
            fact_df = lookup_join(
                fact_df,
                dim_df,
                fk.via,
                "inner" if dimension in selection.matched else "left",
            )

    unknown_fields = [
        name for name in fields if _flatten_field_name(name) not in fact_df.columns
    ]
    if unknown_fields:
        raise UnknownNameError(f"{fact} has no field {', '.join(unknown_fields)}")
    for name, allowed_values in selection.slicers.items():
        fact_df = fact_df.filter(_isin_null_safe(name, allowed_values))
    return fact_df


def _read_fact(
    mart: Mart, fact: str, period: Period | None, per_document: bool
) -> DataFrame:
    if period:
        return mart.dated(fact, period, per_document=per_document)
    return mart.document_sums(fact) if per_document else mart.rows(fact)


def _read_dimension(mart: Mart, dimension: str, fields: Collection[str]) -> DataFrame:
    """Read a dimension's join key and any requested fields that belong to it."""
    fk = _DIMENSION_TABLES[dimension]
    columns = [
        name
        for name in mart.rows(fk.dimension).columns
        if f"{dimension}.{name}" in fields
    ]
    aliased_cols = (
        F.col(name).alias(_flatten_field_name(f"{dimension}.{name}"))
        for name in columns
    )
    return mart.members(fk, *columns).select(fk.via, *aliased_cols)


def _get_attribute_values(
    mart: Mart, attribute: str, group_by: Sequence[str], selection: Selection
) -> DataFrame:
    """Return each item's values for an attribute. Filter-only attributes keep one per item to avoid join fan-out."""
    name = f"attribute.{attribute}"
    attribute_df = mart.rows(tables.DIM_ITEM_ATTRIBUTE).filter(
        F.col("attribute") == attribute
    )
    values_df = attribute_df.select(
        "item_code", F.col("attribute_value").alias(_flatten_field_name(name))
    )
    if name in group_by:
        return values_df.distinct()
    preferred_value = F.max_by(
        _quote_field_name(name),
        _isin_null_safe(name, selection.slicers[name]).eqNullSafe(True),
    )
    return values_df.groupBy("item_code").agg(
        preferred_value.alias(_flatten_field_name(name))
    )


def _isin_null_safe(name: str, allowed_values: Collection[Any]) -> Column:
    column = F.col(_quote_field_name(name))
    is_allowed = column.isin([value for value in allowed_values if value is not None])
    return is_allowed | column.isNull() if None in allowed_values else is_allowed


def _group_measures_by_fact(measures: Sequence[str]) -> dict[str, list[str]]:
    if not measures or not set(measures) <= set(MEASURES):
        raise UnknownNameError(
            f"choose one or more measures from: {', '.join(MEASURES)}"
        )
    measures_by_fact: dict[str, list[str]] = {}
    for name in measures:
        measures_by_fact.setdefault(MEASURES[name].fact, []).append(name)
    return measures_by_fact


def _build_aggregates(measures: Iterable[str]) -> list[Column]:
    return [MEASURES[name].aggregate().alias(name) for name in measures]


def _dimension(name: str) -> str:
    """Return the dimension a field belongs to, or the field name itself for a fact table column."""
    return "item" if name.startswith("attribute.") else name.partition(".")[0]


def _get_dimension_columns(dimension: str, fields: Iterable[str]) -> list[str]:
    return [
        name.removeprefix(f"{dimension}.")
        for name in fields
        if name.startswith(f"{dimension}.")
    ]


def _flatten_field_name(name: str) -> str:
    """Return a field's internal column name, which avoids collisions with fact table columns."""
    return name.replace(".", "__")


def _quote_field_name(name: str) -> str:
    return quoted(_flatten_field_name(name))


def _get_output_names(fields: Sequence[str]) -> list[str]:
    """Return each field's output column name, dropping the qualifier unless that would cause a collision."""
    short_names = {name: name.rpartition(".")[2].lower() for name in fields}
    name_counts = Counter(short_names.values())
    return [
        (
            short_names[name]
            if name_counts[short_names[name]] == 1
            else name.replace(".", "_")
        )
        for name in fields
    ]
