"""The mart interface used by reports, and an implementation backed by stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import DEFAULT_CALENDAR, Period
from tallyloom.operators.joins import prevent_oversized_broadcast, union_all
from tallyloom.operators.ranking import first_per_key
from tallyloom.sources.folder import TableFolder
from tallyloom.warehouse import tables
from tallyloom.warehouse.staging import Staging
from tallyloom.warehouse.tables import MART_TABLES, ForeignKey


class Mart(ABC):
    """Provides each mart table with the surrogate keys the caller needs.

    Surrogate keys cost a sort and several joins, and reports do not need them. ``rows`` therefore
    guarantees only a table's business columns, ``linked`` adds its dimension keys, and ``table`` also
    adds its own surrogate key. ``own_keys`` adds that key without the dimension joins.
    """

    def __init__(
        self, staging: Staging, as_of: date, calendar: Period = DEFAULT_CALENDAR
    ) -> None:
        self.spark = staging.spark
        self.staging = staging
        self.as_of = as_of
        self.calendar = calendar

    @abstractmethod
    def rows(self, name: str) -> DataFrame:
        """Return a table with at least its business columns."""

    @abstractmethod
    def linked(
        self, name: str, condense: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return a fact with at least its business columns and dimension keys.

        If ``item_key`` requires a join, ``condense`` can pre-aggregate the rows, but must preserve
        ``item_code``. A stored fact already has its keys and is returned unchanged.
        """

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return a table with all its keys."""

    @abstractmethod
    def own_keys(self, name: str) -> DataFrame:
        """Return a table with at least its surrogate key, its sort keys and the natural keys that facts join on."""

    @abstractmethod
    def layers(self, name: str, staging_table: str, *columns: str) -> DataFrame:
        """Return ``Staging.layers`` plus ``in_mart``, for a table that maps one-to-one to ``staging_table``."""

    @abstractmethod
    def document_sums(self, name: str) -> DataFrame:
        """Return a sales fact's header columns, quantity and net amounts, in one or more rows per document."""

    def dated(
        self, name: str, period: Period | None = None, *, per_document: bool = False
    ) -> DataFrame:
        """Filter a transaction fact to ``period``, which defaults to the full calendar."""
        period = period or self.calendar
        df = self.document_sums(name) if per_document else self.rows(name)
        if tables.YEAR_PARTITION_COL in df.columns and self.calendar.contains(period):
            df = df.filter(
                F.col(tables.YEAR_PARTITION_COL).between(
                    period.first.year, period.last.year
                )
            )
        return df.filter(period.covers(MART_TABLES[name].date))

    def members(self, fk: ForeignKey, *columns: str) -> DataFrame:
        """Return the given dimension columns, with one row per value of the fact's join key."""
        return deduplicate_dimension(self.rows(fk.dimension), fk, *columns)

    def customers(self, *columns: str) -> DataFrame:
        """Return active customers, keyed by ``customer``."""
        return self.members(tables.CUSTOMER_FK, *columns)

    def items(self, *columns: str) -> DataFrame:
        """Return items deduplicated by ``item_code``, keeping the row with the lowest id."""
        return self.members(tables.ITEM_FK, *columns)

    def warehouses(self, *columns: str) -> DataFrame:
        """Return leaf warehouses, keyed by ``warehouse``."""
        return self.members(tables.WAREHOUSE_FK, *columns)


class StoredMart(Mart):
    """A mart that reads the tables written by a load."""

    def __init__(
        self,
        folder: TableFolder,
        staging: Staging,
        as_of: date,
        calendar: Period = DEFAULT_CALENDAR,
    ):
        super().__init__(staging, as_of, calendar)
        self._stored = folder

    def table(self, name: str) -> DataFrame:
        return self._stored.read(name)

    rows = own_keys = document_sums = table

    def linked(
        self, name: str, condense: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        return self.table(name)

    def layers(self, name: str, staging_table: str, *columns: str) -> DataFrame:
        return union_all(
            [
                self.staging.layers(staging_table),
                self.table(name).selectExpr(*columns, "true AS in_mart"),
            ]
        )

    def members(self, fk: ForeignKey, *columns: str) -> DataFrame:
        size_bytes = self._stored.size(fk.dimension).in_bytes({fk.member, *columns})
        return prevent_oversized_broadcast(super().members(fk, *columns), size_bytes)


def deduplicate_dimension(
    dimension_df: DataFrame, fk: ForeignKey, *columns: str
) -> DataFrame:
    """Select the join key ``fk.via`` and ``columns``. Only item codes are deduplicated, as ids are already unique."""
    output_columns = dict.fromkeys([fk.via, *columns])
    if fk.member != "item_code":
        return dimension_df.withColumn(fk.via, F.col(fk.member)).selectExpr(
            *output_columns
        )
    non_null_df = dimension_df.filter("item_code IS NOT NULL")
    if len(output_columns) == 1:
        return non_null_df.select("item_code").distinct()
    candidates_df = non_null_df.selectExpr(*(output_columns | {"item_id": None}))
    return first_per_key(candidates_df, ["item_code"], ["item_id"]).selectExpr(
        *output_columns
    )
