"""Run SQL over an export with DuckDB, and compare tables regardless of row order."""

from __future__ import annotations

import math
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.exports import FILES


def run_sql(query: str, export_path: str) -> pa.Table:
    """Run a DuckDB query against the export's tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in FILES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{export_path}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that two DataFrames are equal, ignoring column and row order."""
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert_same_table(
        actual_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
