"""Helpers for column aliases, quoting and sort order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column with its keyword name, for use in ``select`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def nulls_highest(*names: str) -> list[ColumnOrName]:
    """Build sort keys that rank nulls highest, even inside a struct, where Spark ranks them lowest."""
    return [sort_key for name in names for sort_key in (F.isnull(name), name)]
