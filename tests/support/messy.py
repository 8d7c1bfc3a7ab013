"""Generate a small random export with frequent edge cases and data quality issues.

All values are synthetic, including the deliberately corrupted text. They are sampled from small
pools, so ties, duplicate keys, hot keys, orphaned references and cycles are common, as are nulls
in every nullable column.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa

from tests.support.exports import Record, file_schema, write_export

NULL_FRACTION = 0.08


def _ids(prefix: str, count: int) -> list[str]:
    """Generate IDs without zero padding, so lexicographic order differs from numeric order."""
    return [f"{prefix}{index}" for index in range(count)]


def _build_skewed_pool(ids: Sequence[str], *extra_ids: str) -> list[str]:
    """Build a value pool in which the first ID is sampled about a third of the time."""
    return [ids[0]] * (len(ids) // 2) + [*ids, *extra_ids]


IDS_BY_TABLE = {
    "customer_master": [*_ids("C", 30), "c1", "C1 ", "Ç", "\U0001f9f5", "Ｃ", ""],
    "item_master": ["PKG-POLYBAG", *_ids("I", 40), ""],
    "warehouse_master": ["Arvenpur Stores - VW", *_ids("W", 14)],
    "item_variant_attribute": _ids("A", 250),
    "stock_ledger_entry": _ids("E", 2500),
    "sales_order": _ids("O", 200),
    "sales_order_item": _ids("OL", 700),
    "sales_invoice": _ids("V", 200),
    "sales_invoice_item": _ids("VL", 900),
    "work_order": _ids("M", 200),
    "buying_document": _ids("B", 200),
}

_CUSTOMERS = _build_skewed_pool(IDS_BY_TABLE["customer_master"], "nobody", "\ufeffC2")
_ITEMS = _build_skewed_pool(IDS_BY_TABLE["item_master"][:25], "retired", "\ufeffI3", "")
_WAREHOUSES = _build_skewed_pool(
    IDS_BY_TABLE["warehouse_master"], "nowhere", "elsewhere", "\ufeffW2"
)

_TEXT = [
    "plain",
    "Plain",
    "plain ",
    "",
    "\ufeff₹5\u202f€£",
    "no\u00a0break",
    'a,"b";\\\r\nc',
    "布",
    "null",
]
_AMOUNTS = [
    0,
    0,
    1,
    1,
    2,
    3,
    7,
    16,
    100,
    -1,
    -5,
    -100,
    "0.01",
    "2.5",
    "0.402",
    "-0.402",
    "0.000001",
    "123456.654321",
]
_DAYS = """2019-12-31 2020-01-01 2021-01-01 2022-03-31 2022-04-30 2024-03-31 2024-04-01 2024-12-30 2025-01-01
    2025-03-13 2025-03-14 2025-04-01 2025-06-30 2025-07-01 2025-12-13 2025-12-14 2025-12-31 2026-02-11 2026-02-12
    2026-02-28 2026-03-06 2026-03-07 2026-03-13 2026-03-14 2026-03-15 2026-03-21 2026-03-22 2030-12-31 2031-01-01
    2051-06-01""".split()
_SNAPSHOT_TIMES = [
    "2025-12-31 23:59:59.999999",
    "2026-01-01",
    "2026-03-08 02:30",
    "2026-03-14 10:00:00.000001",
]
_LATER_TIMES = [
    f"2026-03-{day} 00:00:00.00000{microsecond}"
    for day in range(15, 22)
    for microsecond in (1, 2)
]
_BOOLEAN_STRINGS = ["1", "Yes", "true", "1", "0", "No", "false", "yes", "TRUE"]

_VALUE_POOLS: dict[str, Sequence[Any]] = {
    "name": _ids("child", 30),
    "docstatus": [1, 1, 1, 1, 1, 1, 0, 2],
    "customer": _CUSTOMERS,
    "item_code": _ITEMS,
    "production_item": _ITEMS,
    "warehouse": _WAREHOUSES,
    "parent_warehouse": _WAREHOUSES,
    "variant_of": [*IDS_BY_TABLE["item_master"], "retired"],
    "so_detail": _build_skewed_pool(IDS_BY_TABLE["sales_order_item"]),
    "return_against": _build_skewed_pool(IDS_BY_TABLE["sales_invoice"], "purged"),
    "territory": ["North", "North", "West", "South", "East", "north", "West ", ""],
    "disabled": [0, 0, 0, 0, 0, 0, 1],
    "is_internal_customer": [0, 0, 0, 0, 0, 0, 1],
    "is_group": [0, 0, 0, 1],
    "is_return": [0, 0, 0, 1, 2],
    "is_cancelled": ["No", "No", "No", "0", "1", "Yes", "yes"],
    "is_active": _BOOLEAN_STRINGS,
    "is_default": _BOOLEAN_STRINGS,
    "posting_time": ["09:00:00", "9:00:00", "23:59:59"],
    "voucher_type": ["Stock Entry", "Stock Entry", "Delivery Note"],
    "voucher_no": _ids("X", 1500),
    "batch_no": [*_ids("LOT", 400), "", ""],
    "attribute": ["COLOUR", "COLOUR", "SIZE", "COMPOSITION", "FIT"],
    "attribute_value": ["CHALK", "SOOT", "INK BLUE", "chalk", "M", ""],
    "sales_order.status": [
        "To Deliver",
        "To Deliver and Bill",
        "To Bill",
        "Completed",
        "Closed",
        "Draft",
    ],
    "sales_invoice.status": ["Paid", "Unpaid", "Partly Paid", "Overdue", "Return"],
    "work_order.status": [
        "Not Started",
        "In Process",
        "Submitted",
        "Completed",
        "Stopped",
        "Closed",
    ],
    "buying_document.status": [
        "To Receive",
        "To Receive",
        "Completed",
        "On Hold",
        "Closed",
        "Cancelled",
    ],
    "sales_order_item.parent": _build_skewed_pool(
        IDS_BY_TABLE["sales_order"], "purged"
    ),
    "sales_invoice_item.parent": _build_skewed_pool(
        IDS_BY_TABLE["sales_invoice"], "purged"
    ),
    "item_variant_attribute.parent": _ITEMS,
    "item_master.item_code": ["PKG-POLYBAG", *IDS_BY_TABLE["item_master"][:25], ""],
    "change_log.modified": [*_SNAPSHOT_TIMES, *_LATER_TIMES],
}


def write_messy_export(folder: Path, seed: int = 1) -> str:
    """Write the export and return its path.

    Only the source's guarantees hold: record IDs are unique, and changes that share an ID are exact duplicates.
    """
    rng = random.Random(seed)
    tables = {
        table: [_random_row(rng, table) | {"name": name} for name in names]
        for table, names in IDS_BY_TABLE.items()
    }
    for rows in tables.values():
        rng.shuffle(rows)
    ledger = tables["stock_ledger_entry"]
    ledger += [
        entry | {"name": f"E{index} again"}
        for index, entry in enumerate(ledger[:40] + ledger[:10])
    ]
    for document in tables["buying_document"]:
        document["doctype"] = rng.choice(
            ["Purchase Order", "Purchase Order", "Material Request", "Quotation"]
        )
    changes = [_random_change(rng, change_id) for change_id in range(700)]
    changes += rng.choices(changes, k=70)
    rng.shuffle(changes)
    return write_export(folder, change_log=changes, **tables)


def _random_change(rng: random.Random, change_id: int) -> Record:
    doctype, names = rng.choice(
        [
            ("Customer", _CUSTOMERS),
            ("Sales Invoice", _build_skewed_pool(_ids("V", 230))),
        ]
    )
    metadata = {
        "change_id": change_id,
        "doctype": doctype,
        "name": rng.choice(names),
        "captured_at": "2026-05-01",
    }
    return (
        _random_row(rng, "change_log")
        | metadata
        | {"op": rng.choice(["update", "update", "update", "insert", "delete"])}
    )


def _random_row(rng: random.Random, table: str) -> Record:
    return {
        field.name: _random_value(rng, table, field) for field in file_schema(table)
    }


def _random_value(rng: random.Random, table: str, field: pa.Field) -> Any:
    data_type = field.type
    if rng.random() < NULL_FRACTION:
        return None
    if pa.types.is_struct(data_type):
        return {
            nested_field.name: _random_value(rng, table, nested_field)
            for nested_field in data_type
        }
    if pa.types.is_list(data_type):
        return [
            _random_value(rng, table, data_type.value_field)
            for _ in range(rng.randrange(5))
        ]
    pool = (
        _VALUE_POOLS.get(f"{table}.{field.name}")
        or _VALUE_POOLS.get(field.name)
        or _get_pool_for_type(data_type)
    )
    # Keep cardinality low in the change log's tracked columns so that many changes are no-ops.
    is_tracked = table == "change_log" and field.name in (
        "customer_group",
        "territory",
        "credit_limit",
    )
    return rng.choice(pool[:2] if is_tracked else pool)


def _get_pool_for_type(data_type: pa.DataType) -> Sequence[Any]:
    if pa.types.is_decimal(data_type):
        return _AMOUNTS
    if pa.types.is_date(data_type):
        return _DAYS
    if pa.types.is_timestamp(data_type):
        return _SNAPSHOT_TIMES
    return [1, 1, 1, 0, 2] if pa.types.is_integer(data_type) else _TEXT
