"""Helpers for reading the sample exports and building small test exports with the same schemas."""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyloom.sources.export import CHANGE_LOG, EXPORT_MAPPINGS

Record = dict[str, Any]

FILES = (
    *dict.fromkeys(mapping.file for mapping in EXPORT_MAPPINGS.values()),
    CHANGE_LOG,
)

_TEXT_REPLACEMENTS = str.maketrans(
    {"\ufeff": "", "\u202f": " ", "₹": "Rs.", "€": "EUR", "£": "GBP"}
)
_LOSSLESS_WRITE_OPTIONS = {
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def sample_path(scale_factor: str) -> str:
    """Return the path of the sample export for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@cache
def file_schema(name: str) -> pa.Schema:
    """Return the Arrow schema of an export file."""
    return pq.ParquetDataset(
        f"{sample_path('sf0.001')}/{name}.parquet"
    ).schema.remove_metadata()


def write_export(folder: Path, **rows: Sequence[Record]) -> str:
    """Write an export and return its path. Omitted tables are written with no rows."""
    assert set(rows) <= set(FILES)
    for name in FILES:
        write_file(folder / f"{name}.parquet", name, rows.get(name, []))
    return str(folder)


def write_file(path: Path, name: str, rows: Sequence[Record]) -> None:
    """Write one table to Parquet. Omitted columns are null; dates may be strings and decimals may be plain numbers."""
    schema = file_schema(name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [_cast_value(row, pa.struct(schema)) for row in rows], schema
        ),
        path,
    )


def write_as_text(rows: DataFrame, path: str, text_format: str) -> None:
    """Write a DataFrame as a JSON or CSV extract with every column cast to string."""
    string_df = rows.selectExpr(*(f"string({name}) AS {name}" for name in rows.columns))
    string_df.write.format(text_format).options(
        **_LOSSLESS_WRITE_OPTIONS[text_format]
    ).save(path)


def read_file(export_path: str, name: str) -> list[Record]:
    """Read one export table as a list of records."""
    return pq.read_table(f"{export_path}/{name}.parquet").to_pylist()


def write_cleaned_copy(export_path: str, folder: Path) -> str:
    """Copy an export, applying the text cleaning expected from extraction without using Spark."""
    return write_export(
        folder, **{name: _clean_value(read_file(export_path, name)) for name in FILES}
    )


def _clean_value(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _clean_value(field_value) for name, field_value in value.items()}
    if isinstance(value, list):
        return [_clean_value(element) for element in value]
    return value.translate(_TEXT_REPLACEMENTS) if isinstance(value, str) else value


def _cast_value(value: Any, data_type: pa.DataType) -> Any:
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return {
            name: _cast_value(field_value, data_type.field(name).type)
            for name, field_value in value.items()
        }
    if pa.types.is_list(data_type):
        return [_cast_value(element, data_type.value_type) for element in value]
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_date(data_type):
        return date.fromisoformat(str(value))
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value))
    return value


# Factories for synthetic records that pass every staging rule unless a test overrides a column.


def customer(name: str = "C1", **overrides: Any) -> Record:
    return {
        "name": name,
        "customer_name": name,
        "disabled": 0,
        "is_internal_customer": 0,
        **overrides,
    }


def item(name: str = "I1", **overrides: Any) -> Record:
    return {
        "name": name,
        "item_code": name,
        "item_name": name,
        "is_stock_item": 1,
        **overrides,
    }


def warehouse(name: str = "W1", **overrides: Any) -> Record:
    return {"name": name, "warehouse_name": name, "is_group": 0, **overrides}


def ledger_entry(name: str, **overrides: Any) -> Record:
    stock_key = {"item_code": "I1", "warehouse": "W1"}
    return {
        "name": name,
        **stock_key,
        "posting_date": "2026-03-01",
        "is_cancelled": "No",
        **overrides,
    }


def order(name: str = "O1", **overrides: Any) -> Record:
    defaults = {
        "docstatus": 1,
        "customer": "C1",
        "status": "To Deliver",
        "transaction_date": "2026-03-01",
    }
    return {"name": name, **defaults, **overrides}


def invoice(name: str = "V1", **overrides: Any) -> Record:
    return {
        "name": name,
        "docstatus": 1,
        "customer": "C1",
        "posting_date": "2026-03-01",
        "is_return": 0,
        **overrides,
    }


def line(name: str, parent: str | None, **overrides: Any) -> Record:
    return {
        "name": name,
        "parent": parent,
        "item_code": "I1",
        "warehouse": "W1",
        "qty": 1,
        **overrides,
    }


def work_order(name: str, **overrides: Any) -> Record:
    return {
        "name": name,
        "docstatus": 1,
        "production_item": "I1",
        "status": "In Process",
        **overrides,
    }


def purchase_order(name: str, *lines: Record, **overrides: Any) -> Record:
    defaults = {"doctype": "Purchase Order", "docstatus": 1, "status": "To Receive"}
    return {"name": name, **defaults, "line_items": list(lines), **overrides}


def customer_change(
    change_id: int,
    modified: str | None,
    name: str = "C1",
    op: str = "update",
    **row: Any,
) -> Record:
    return _change(change_id, "Customer", name, op, modified) | {
        "customer_row": row or None
    }


def invoice_change(
    change_id: int,
    modified: str | None,
    name: str = "V1",
    op: str = "update",
    **row: Any,
) -> Record:
    return _change(change_id, "Sales Invoice", name, op, modified) | {
        "invoice_row": row or None
    }


def _change(
    change_id: int, doctype: str, name: str, op: str, modified: str | None
) -> Record:
    timestamps = {"modified": modified, "captured_at": "2026-05-01"}
    return {
        "change_id": change_id,
        "doctype": doctype,
        "name": name,
        "op": op,
        **timestamps,
    }
