"""Estimate a table's in-memory size from metrics observed while it is written."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyloom.functions.columns import quoted


class TableSize(NamedTuple):
    """A table's row count and the size in bytes of each string column."""

    row_count: int
    text_bytes: dict[str, int]

    @staticmethod
    def metrics(df: DataFrame, measure_text: bool = True) -> list[Column]:
        """Return the size metrics to observe on ``df``. Spark pads strings to a multiple of eight bytes."""
        string_cols = [
            quoted(name)
            for name, dtype in df.dtypes
            if measure_text and dtype == "string"
        ]
        size_exprs = (
            f"zeroifnull(sum((octet_length({name}) + 7) & -8)) AS {name}"
            for name in string_cols
        )
        return list(map(F.expr, ("count(*) AS _rows", *size_exprs)))

    @classmethod
    def observed(cls, observation: Observation) -> TableSize:
        """Create a ``TableSize`` from an observation of ``metrics``."""
        metric_values = observation.get
        return cls(metric_values.pop("_rows"), metric_values)

    def in_bytes(self, columns: Collection[str]) -> int:
        """Return the size of ``columns`` in Spark's row format: eight bytes per row and per field, plus string data."""
        return 8 * self.row_count * (1 + len(columns)) + sum(
            self.text_bytes.get(name, 0) for name in columns
        )
