"""The mart's star schema: each table's surrogate key and each fact's foreign keys to the dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from tallyloom.warehouse.readiness import UNMATCHED_KEY

DIM_DATE = "dim_date"
DIM_CUSTOMER = "dim_customer"
DIM_ITEM = "dim_item"
DIM_ITEM_ATTRIBUTE = "dim_item_attribute"
DIM_WAREHOUSE = "dim_warehouse"
ORDER_LINES = "fact_sales_order_line"
INVOICE_LINES = "fact_sales_invoice_line"
MOVEMENTS = "fact_stock_movement"
SHORTAGES = "fact_material_shortage"
ORDER_READINESS = "fact_sales_order_readiness"
ITEM_READINESS = "fact_item_master_readiness"
WORK_ORDER_READINESS = "fact_work_order_readiness"
PURCHASE_READINESS = "fact_purchase_readiness"

DISPLAY_NAME_COLUMNS = {
    DIM_CUSTOMER: "customer_name",
    DIM_ITEM: "item_name",
    DIM_WAREHOUSE: "warehouse_name",
}

LOAD_TIME_COL = "dw_load_date"
YEAR_PARTITION_COL = "posting_year"


@dataclass(frozen=True)
class ForeignKey:
    """A surrogate key lookup that joins the fact's ``via`` column to the dimension's ``member`` column.

    ``labels`` lists additional dimension columns to denormalize into the fact.
    """

    dimension: str
    member: str
    via: str
    labels: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The surrogate key, which has the same name in the fact and in the dimension."""
        return MART_TABLES[self.dimension].key


CUSTOMER_FK = ForeignKey(DIM_CUSTOMER, "customer_id", "customer")
ITEM_FK = ForeignKey(DIM_ITEM, "item_code", "item_code")
WAREHOUSE_FK = ForeignKey(DIM_WAREHOUSE, "warehouse_id", "warehouse")


@dataclass(frozen=True)
class MartTableSpec:
    """Key definitions for a mart table.

    The surrogate ``key`` is assigned by sorting on ``order``; foreign keys with no match default to ``unmatched``.
    Transaction facts also specify their ``date`` column and its date key ``date_id``, and are partitioned by year.
    """

    key: str | None = None
    order: tuple[str, ...] = ()
    links: tuple[ForeignKey, ...] = ()
    unmatched: int | None = None
    date: str | None = None
    date_id: str | None = None


_ATTRIBUTE_VALUE_COLUMNS = (
    "item_code",
    "attribute",
    "attribute_value",
    "is_numeric",
    "from_range",
    "to_range",
    "increment",
)

DIMENSIONS = {
    DIM_DATE: MartTableSpec("date_id"),
    DIM_CUSTOMER: MartTableSpec("customer_key", ("customer_id",)),
    DIM_ITEM: MartTableSpec("item_key", ("item_id",)),
    DIM_ITEM_ATTRIBUTE: MartTableSpec(
        "attribute_key", (*_ATTRIBUTE_VALUE_COLUMNS, "assignment_id")
    ),
    DIM_WAREHOUSE: MartTableSpec("warehouse_key", ("warehouse_id",)),
}

TRANSACTION_FACTS = {
    ORDER_LINES: MartTableSpec(
        "fact_key",
        ("item_id",),
        (CUSTOMER_FK, ITEM_FK, WAREHOUSE_FK),
        date="order_date",
        date_id="order_date_id",
    ),
    INVOICE_LINES: MartTableSpec(
        "fact_key",
        ("item_id",),
        (CUSTOMER_FK, ITEM_FK, WAREHOUSE_FK),
        date="invoice_date",
        date_id="invoice_date_id",
    ),
    MOVEMENTS: MartTableSpec(
        "fact_key",
        ("entry_id",),
        (ITEM_FK, WAREHOUSE_FK),
        date="transaction_date",
        date_id="date_id",
    ),
}

READINESS_FACTS = {
    SHORTAGES: MartTableSpec(links=(ITEM_FK, WAREHOUSE_FK), unmatched=UNMATCHED_KEY),
    ORDER_READINESS: MartTableSpec(
        "fact_key", ("order_id",), (CUSTOMER_FK,), UNMATCHED_KEY
    ),
    ITEM_READINESS: MartTableSpec(
        "fact_key",
        ("item_code", "item_id"),
        (ForeignKey(DIM_ITEM, "item_id", "item_id"),),
    ),
    WORK_ORDER_READINESS: MartTableSpec(
        "fact_key",
        ("work_order_id",),
        (ForeignKey(DIM_ITEM, "item_code", "item_code", ("item_name",)),),
        UNMATCHED_KEY,
    ),
    PURCHASE_READINESS: MartTableSpec(
        "fact_key",
        ("po_id", "po_item_id", "line_no"),
        (ITEM_FK, WAREHOUSE_FK),
        UNMATCHED_KEY,
    ),
}

FACTS = TRANSACTION_FACTS | READINESS_FACTS
MART_TABLES = DIMENSIONS | FACTS
