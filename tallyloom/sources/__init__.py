"""Table sources and sinks: Parquet exports, text extracts, databases and table folders."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class TableSource(Protocol):
    """Interface for reading flat tables by name."""

    spark: SparkSession

    def names(self) -> list[str]:
        """Return the names of the available tables."""

    def read(self, name: str) -> DataFrame:
        """Read all rows and columns of a table."""


class TableSink(Protocol):
    """Interface for writing tables by name."""

    def replace(self, name: str, rows: DataFrame) -> int:
        """Replace a table's rows and schema, and return the number of rows written."""
