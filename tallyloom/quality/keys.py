"""Primary and foreign key checks, since file storage does not enforce these constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import union_all
from tallyloom.parallel import for_each_table
from tallyloom.quality import FAIL, PASS
from tallyloom.warehouse import tables
from tallyloom.warehouse.mart import Mart
from tallyloom.warehouse.rules import sales_inventory_rules

FACT_LABELS = {
    tables.INVOICE_LINES: "invoice_line",
    tables.ORDER_LINES: "order_line",
    tables.MOVEMENTS: "stock_movement",
}


class UniqueKey(NamedTuple):
    """A set of columns expected to uniquely identify each row of a table."""

    table: str
    kind: str
    rows: DataFrame
    columns: Sequence[str]


def get_declared_keys(mart: Mart) -> list[UniqueKey]:
    """Return the sales and inventory staging primary keys, and the mart's primary, business and join keys."""

    def read_with_keys(name: str) -> DataFrame:
        return (
            mart.own_keys(name) if tables.MART_TABLES[name].key else mart.linked(name)
        )

    mart_dfs = for_each_table(mart.spark, tables.MART_TABLES, read_with_keys)
    staging_rules = {name: mart.staging.rules[name] for name in sales_inventory_rules()}
    keys = [
        UniqueKey(name, "primary", mart.staging.read(name), [rule.id])
        for name, rule in staging_rules.items()
        if rule.unique
    ]
    for name, layout in tables.MART_TABLES.items():
        columns = [layout.key] if layout.key else [fk.key for fk in layout.links]
        keys.append(UniqueKey(name, "primary", mart_dfs[name], columns))
    for name in (tables.DIM_CUSTOMER, tables.DIM_ITEM, tables.DIM_WAREHOUSE):
        keys.append(
            UniqueKey(name, "business", mart_dfs[name], tables.MART_TABLES[name].order)
        )
    return [
        *keys,
        UniqueKey(tables.DIM_ITEM, "join", mart_dfs[tables.DIM_ITEM], ["item_code"]),
    ]


def check_unique_keys(keys: Iterable[UniqueKey]) -> DataFrame:
    """For each key, count the rows with a null key and the duplicated key values.

    All keys of a table are checked in a single scan.
    """
    by_table = groupby(sorted(keys, key=attrgetter("table")), attrgetter("table"))
    status = F.when(F.expr("null_keys = 0 AND repeated_keys = 0"), PASS).otherwise(FAIL)
    return union_all(
        _count_key_violations(list(table_keys)) for _, table_keys in by_table
    ).withColumn("status", status)


def check_child_ids(mart: Mart) -> DataFrame:
    """Check for null and duplicate ids in child tables that nothing joins to, whose ids are loaded unvalidated."""
    id_columns = {
        name: rule.id for name, rule in mart.staging.rules.items() if not rule.unique
    }
    return check_unique_keys(
        UniqueKey(name, "primary", mart.staging.read(name), [id_columns[name]])
        for name in id_columns
    )


def check_orphan_keys(mart: Mart) -> DataFrame:
    """Count referential integrity violations for each transaction fact and dimension.

    ``unresolved_rows`` counts rows with a null foreign key because the source value matched no dimension
    row, and ``unresolved_values`` counts their distinct source values. ``orphan_keys`` counts foreign keys
    missing from the dimension, which indicates that the two tables come from different builds.
    """
    return union_all(
        for_each_table(
            mart.spark, FACT_LABELS, lambda fact: _count_orphan_keys(mart, fact)
        ).values()
    )


def _count_key_violations(keys: Sequence[UniqueKey]) -> DataFrame:
    """Count null and duplicate values for the keys of one table, using one grouping set per key."""
    columns = list(dict.fromkeys(column for key in keys for column in key.columns))
    grouped = keys[0].rows.groupingSets([list(key.columns) for key in keys], *columns)
    value_counts = grouped.agg(
        F.count("*").alias("copies"), F.grouping_id().alias("left_out")
    )

    def build_metrics_expr(key: UniqueKey) -> str:
        in_grouping_set = f"left_out = {sum(2**bit for bit, name in enumerate(reversed(columns)) if name not in key.columns)}"
        is_null = " OR ".join(f"{column} IS NULL" for column in key.columns)
        return f"""struct(
            '{key.table}' AS table_name,
            '{key.kind}' AS key_kind,
            zeroifnull(sum(copies) FILTER (WHERE {in_grouping_set})) AS row_count,
            zeroifnull(sum(copies) FILTER (WHERE {in_grouping_set} AND ({is_null}))) AS null_keys,
            count_if({in_grouping_set} AND copies > 1 AND NOT ({is_null})) AS repeated_keys)"""

    return value_counts.selectExpr(
        f"array({', '.join(map(build_metrics_expr, keys))}) AS found"
    ).select(F.inline("found"))


def _count_orphan_keys(mart: Mart, fact: str) -> DataFrame:
    """Count a fact's orphan keys by unioning and grouping fact and dimension keys, in one scan with no join."""
    layout = tables.MART_TABLES[fact]
    foreign_keys = {fk.dimension: (fk.key, fk.via) for fk in layout.links}
    foreign_keys[tables.DIM_DATE] = (layout.date_id, layout.date)
    fact_references = _count_dimension_references(mart, fact, foreign_keys)
    dimension_keys = [
        mart.table(name).selectExpr(
            f"'{name}' AS target", f"bigint({dimension.key}) AS key", "0 AS uses"
        )
        for name, dimension in tables.DIMENSIONS.items()
        if name in foreign_keys
    ]
    # A placeholder row keeps each dimension in the report when both tables are empty.
    placeholders = mart.spark.sql(
        f"SELECT explode(array{tuple(foreign_keys)}) AS target, 0 AS uses"
    )
    grouped = union_all([fact_references, *dimension_keys, placeholders]).groupBy(
        "target", "key", "value"
    )
    value_counts = grouped.agg(
        F.sum("uses").alias("uses"), F.expr("min(uses) = 0 AS is_held")
    )
    counts = value_counts.groupBy("target").agg(
        F.expr("sum(uses) AS fact_rows"),
        F.expr("sum(if(key IS NULL, uses, 0)) AS unresolved_rows"),
        F.expr("count(value) AS unresolved_values"),
        F.expr("count_if(key IS NOT NULL AND NOT is_held) AS orphan_keys"),
    )
    labels = (f"'{FACT_LABELS[fact]}' AS fact", "replace(target, 'dim_') AS dimension")
    return counts.selectExpr(*labels, "* EXCEPT (target)")


def _count_dimension_references(
    mart: Mart, fact: str, foreign_keys: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Count a fact's references (``uses``) to each ``target`` dimension by ``key``, or by ``value`` if unresolved.

    When item keys still need a lookup, rows are pre-aggregated so the join processes one row per item code.
    """
    stack_args = ", ".join(
        f"'{dimension}', bigint({key}), if({key} IS NULL, string({value}), NULL)"
        for dimension, (key, value) in foreign_keys.items()
    )

    def unpivot_references(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"stack({len(foreign_keys)}, {stack_args}) AS (target, key, value)",
            "1 AS uses",
        )

    def pre_aggregate(df: DataFrame) -> DataFrame:
        references = unpivot_references(df.withColumn("item_key", F.lit(None)))
        totals = references.groupBy("target", "key", "value").agg(
            F.sum("uses").alias("uses")
        )
        return totals.withColumn(
            "item_code", F.when(F.col("target") == tables.DIM_ITEM, F.col("value"))
        )

    fact_df = mart.linked(fact, condense=pre_aggregate)
    if "uses" not in fact_df.columns:
        return unpivot_references(fact_df)
    resolved_exprs = (
        "coalesce(key, item_key) AS key",
        "if(item_key IS NULL, value, NULL) AS value",
    )
    return fact_df.selectExpr("target", *resolved_exprs, "uses")
