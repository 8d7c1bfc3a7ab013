"""Customer history as a type 2 slowly changing dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.asof import asof_join
from tallyloom.operators.joins import lookup_join, union_all
from tallyloom.operators.ranking import last_per_key
from tallyloom.operators.split_window import BucketedWindow
from tallyloom.plans.changes import get_doctype_changes, is_valid_change
from tallyloom.sources.scratch import materialize
from tallyloom.sources.versioned import UpsertTable

TRACKED_COLUMNS = ("customer_group", "territory", "credit_limit")

_VERSION_KEY = ("customer_id", "modified")


def get_snapshot_versions(
    customers: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Convert raw customer rows to versions. Their ``change_id`` is null, so CDC changes win timestamp ties."""
    columns = (
        "name AS customer_id",
        "modified",
        "bigint(NULL) AS change_id",
        f"struct({', '.join(tracked_columns)}) AS state",
    )
    return customers.filter("modified IS NOT NULL").selectExpr(*columns)


def get_change_versions(
    change_log: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Convert valid customer changes to versions. Deletes have a null ``state``."""
    state_expr = f"if(is_delete, NULL, struct({', '.join(f'after.{name}' for name in tracked_columns)})) AS state"
    changes = get_doctype_changes(change_log, "Customer").filter(is_valid_change())
    return changes.selectExpr(
        "name AS customer_id", "modified", "change_id", state_expr
    )


def mark_validity_periods(
    versions: DataFrame, key_column: str, time_column: str
) -> DataFrame:
    """Add ``opens_period`` and ``end_date`` to versions, which must be unique per key and timestamp.

    A version opens a validity period when its ``state`` is not null and differs from the previous one.
    The period ends at the next state change, including a change to null.
    """
    window = BucketedWindow(versions, [key_column], [time_column])
    with_previous = window.preceding(versions, nearest={"_before": F.struct("state")})
    state_changed = F.expr("state IS DISTINCT FROM _before.state")
    with_end_date = window.following(
        with_previous, nearest={"end_date": F.when(state_changed, F.col(time_column))}
    )
    return with_end_date.withColumn(
        "opens_period", state_changed & F.isnotnull("state")
    ).drop("_before")


class CustomerHistory:
    """The stored SCD2 history of each customer's tracked columns.

    No-op versions are stored too, because a late-arriving change dated just before one can turn it
    into a real change. This makes the history independent of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tracked_columns: Sequence[str] = TRACKED_COLUMNS,
    ) -> None:
        self.versions = UpsertTable(spark, path, _VERSION_KEY)
        self._tracked = tracked_columns

    def initialise(self, customers: DataFrame) -> None:
        """Open one period per row of the raw customer table, unless the history already exists."""
        if not self.versions.exists():
            open_period_exprs = (
                "cast(NULL AS timestamp_ntz) AS end_date",
                "true AS opens_period",
            )
            self.versions.upsert(
                get_snapshot_versions(customers, self._tracked).selectExpr(
                    "*", *open_period_exprs
                )
            )

    def merge(self, change_log: DataFrame) -> None:
        """Recompute validity periods for the affected customers. This is a no-op if there are no new changes."""
        incoming = get_change_versions(change_log, self._tracked)
        stored = self.versions.read().selectExpr(*incoming.columns, "true AS is_stored")
        affected = lookup_join(
            stored,
            incoming.select("customer_id").distinct(),
            "customer_id",
            "left_semi",
        )
        merged = materialize(
            last_per_key(
                union_all([affected, incoming]),
                _VERSION_KEY,
                ["change_id", "is_stored"],
            )
        )
        if not merged.filter("is_stored IS NULL").isEmpty():
            self.versions.upsert(
                mark_validity_periods(merged.drop("is_stored"), *_VERSION_KEY)
            )

    def periods(self) -> DataFrame:
        """Return one row per validity period. ``end_date`` is exclusive, and null for the current period."""
        validity_exprs = (
            "modified AS effective_date",
            "end_date",
            "end_date IS NULL AS is_current",
        )
        return (
            self.versions.read()
            .filter("opens_period")
            .selectExpr("customer_id", *validity_exprs, "state.*")
        )


def join_customer_as_of(change_log: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each deduplicated invoice change to its customer's tracked columns as of the change timestamp."""
    changes = get_doctype_changes(change_log, "Sales Invoice").filter(
        "modified IS NOT NULL AND after IS NOT NULL"
    )
    events = changes.selectExpr(
        "change_id", "name AS invoice_id", "modified", "after.customer"
    ).distinct()
    # Deduplicate to avoid skew: identical copies of a change cannot be split across tasks.
    versions = union_all(
        [
            get_snapshot_versions(customers),
            materialize(get_change_versions(change_log).distinct()),
        ]
    )
    customer_versions = versions.withColumnRenamed("customer_id", "customer")
    joined = asof_join(
        events,
        customer_versions,
        ["customer"],
        "modified",
        "version",
        ties=["change_id"],
    )
    return joined.selectExpr(
        *events.columns,
        "version.state IS NOT NULL AS customer_found",
        "version.state.*",
    )
