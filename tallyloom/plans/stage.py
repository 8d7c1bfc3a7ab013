"""Write the staging layer."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyloom.errors import InvalidIdsError
from tallyloom.functions.amounts import AMOUNT
from tallyloom.functions.text import clean_text
from tallyloom.operators.joins import lookup_join, union_all
from tallyloom.parallel import for_each_table
from tallyloom.quality import FAIL
from tallyloom.quality.keys import UniqueKey, check_unique_keys
from tallyloom.sources import TableSource
from tallyloom.sources.database import tables_at_once
from tallyloom.sources.folder import TableFolder
from tallyloom.warehouse.staging import Staging, StoredStaging, apply_rule


def write_staging(
    staging: Staging, target: TableFolder, table_names: Collection[str] | None = None
) -> StoredStaging:
    """Overwrite the given staging tables, or all of them by default.

    Every table is checked for missing columns and invalid ids before any write, so a rejected load
    leaves the previous staging layer intact.
    """
    staged_tables = for_each_table(
        staging.spark, table_names or staging.rules, staging.read
    )
    _validate_ids(staging, staged_tables)
    for_each_table(
        staging.spark,
        staged_tables,
        lambda name: target.replace(name, staged_tables[name]),
    )
    return StoredStaging(staging.source, target, staging.rules)


def validate_no_id_collisions(
    source: TableSource, staging: Staging, unchanged: Collection[str] = ()
) -> None:
    """Raise if staged child rows with distinct ids in ``source`` share an id after text cleaning.

    Child ids that were already null or duplicated are harmless and are left to ``check_child_ids``. The ids
    of all other tables are validated during staging. Raw tables listed in ``unchanged`` were not modified
    by cleaning and are not read again.
    """

    def count_id_collisions(name: str) -> int:
        rule = staging.rules[name]
        raw_df = source.read(staging.rules[name].raw)
        if (
            clean_text(raw_df.select("name"), flag="changed")
            .filter("changed")
            .isEmpty()
        ):
            return 0
        # Only top-level string columns are cleaned, so wrapping the id in a struct preserves its original value.
        staged_df = apply_rule(
            clean_text(raw_df.withColumn("original", F.struct("name"))),
            rule,
            "original",
        )
        if rule.owner:
            staged_df = lookup_join(
                staged_df, staging.read(rule.owner.table), rule.owner.via, "left_semi"
            )
        return (
            staged_df.groupBy(rule.id)
            .agg(F.count_distinct("original").alias("ids"))
            .filter("ids > 1")
            .count()
        )

    child_tables = [
        name
        for name, rule in staging.rules.items()
        if not rule.unique and rule.raw not in unchanged
    ]
    collision_counts = for_each_table(
        staging.spark, child_tables, count_id_collisions, tables_at_once(source)
    )
    if errors := [
        f"{name} has {count} ids that cleaning made equal"
        for name, count in collision_counts.items()
        if count
    ]:
        raise InvalidIdsError("; ".join(errors))


def compute_control_totals(staging: Staging, table_names: Collection[str]) -> DataFrame:
    """Return each staging table's row counts before and after filtering, and its total quantity."""

    def compute_table_totals(name: str) -> DataFrame:
        rule = staging.rules[name]
        raw_df = staging.raw(rule.raw).selectExpr("false AS staged")
        staged_df = staging.read(name).selectExpr(
            "true AS staged", f"cast({rule.quantity or 'NULL'} AS {AMOUNT}) AS qty"
        )
        count_exprs = (
            "count_if(NOT staged) AS raw_rows",
            "count_if(staged) AS staged_rows",
        )
        return union_all([raw_df, staged_df]).selectExpr(
            f"'{name}' AS table_name", *count_exprs, "sum(qty) AS qty_total"
        )

    return union_all(map(compute_table_totals, table_names))


def _validate_ids(staging: Staging, table_names: Collection[str]) -> None:
    """Raise if a table that requires unique ids has null or duplicate ones.

    Ids that are valid before the join to the parent table stay valid after it, so the join runs only
    for tables that fail the pre-join check.
    """

    def get_failed_checks(
        tables: list[str], read_table: Callable[[str], DataFrame]
    ) -> list[Row]:
        primary_keys = [
            UniqueKey(name, "primary", read_table(name), [staging.rules[name].id])
            for name in tables
        ]
        return (
            check_unique_keys(primary_keys).filter(F.col("status") == FAIL).collect()
            if primary_keys
            else []
        )

    pre_join_failures = get_failed_checks(
        [name for name in table_names if staging.rules[name].unique],
        staging.whatever_owner,
    )
    errors = [
        f"{row.table_name} has {row.null_keys} null and {row.repeated_keys} repeated ids"
        for row in get_failed_checks(
            [row.table_name for row in pre_join_failures], staging.read
        )
    ]
    if errors:
        raise InvalidIdsError("; ".join(errors))
