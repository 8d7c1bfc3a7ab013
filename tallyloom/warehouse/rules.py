"""Row filters and column mappings from raw tables to staging tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Resolves a name to a top-level column or to a field of an array element.
ColumnResolver = Callable[[str], Column]

# The values of docstatus.
DRAFT, SUBMITTED, CANCELLED = 0, 1, 2

# Values treated as true in bill of materials (BOM) flags.
TRUTHY_VALUES = ("Yes", "1", "true")

# Values of is_cancelled that exclude a ledger entry. Sources that write 0 and 1 need ("Yes", "1").
CANCELLED_VALUES = ("Yes",)


def is_truthy(flag: Column) -> Column:
    """Parse a text or numeric flag as a boolean, preserving nulls."""
    return flag.cast("string").isin(*TRUTHY_VALUES)


def is_submitted(field: ColumnResolver) -> Column:
    """Match submitted documents, excluding drafts and cancelled documents."""
    return field("docstatus") == SUBMITTED


def is_active_customer(field: ColumnResolver) -> Column:
    """Match customers that are explicitly enabled and not flagged as internal."""
    return (field("disabled") == 0) & (F.zeroifnull(field("is_internal_customer")) == 0)


def is_active_bom(field: ColumnResolver) -> Column:
    """Match BOMs that are submitted and active."""
    return is_submitted(field) & is_truthy(field("is_active"))


def is_live_job_card(field: ColumnResolver) -> Column:
    """Match draft and submitted job cards, since cards remain drafts while work is in progress."""
    return field("docstatus").isin(DRAFT, SUBMITTED)


@dataclass(frozen=True)
class ParentRef:
    """The staging table that must contain a row's parent, and the foreign key column that references it."""

    table: str
    via: str


@dataclass(frozen=True)
class StagingRule:
    """Defines how a staging table is derived from a raw table.

    ``columns`` maps each staging column to a SQL expression over the raw columns, starting with the id.
    If ``unique`` is set, a load must reject null or duplicate ids. ``quantity`` names the staging column
    whose sum serves as the table's control total.
    """

    raw: str
    columns: Mapping[str, str]
    keep: Callable[[ColumnResolver], Column] | None = None
    owner: ParentRef | None = None
    unique: bool = True
    quantity: str | None = None

    @property
    def id(self) -> str:
        """The column that identifies a staged row."""
        return next(iter(self.columns))


def _columns(id_column: str, passthrough: str, **derived: str) -> dict[str, str]:
    """Build a column mapping: the id, the whitespace-separated ``passthrough`` columns, then the derived columns."""
    return {
        id_column: "name",
        **{name: name for name in passthrough.split()},
        **derived,
    }


# Amounts are staged in company currency, which the source stores in its base_ columns.
_HEADER_TOTALS = {
    "net_total": "base_net_total",
    "total_taxes": "base_total_taxes_and_charges",
    "grand_total": "base_grand_total",
    "qty": "total_qty",
}
_LINE_AMOUNTS = {"amount": "base_amount", "net_amount": "base_net_amount"}

_AUDIT_COLUMNS = "creation modified"
_SALES_HEADER_COLUMNS = (
    f"{_AUDIT_COLUMNS} customer customer_name currency company territory project status"
)
_SALES_LINE_COLUMNS = "item_code item_name brand item_group qty uom rate base_rate discount_percentage warehouse"
_ORDER_DATE_EXPR = "coalesce(transaction_date, order_date)"


def sales_inventory_rules(
    cancelled_values: Sequence[str] = CANCELLED_VALUES,
) -> dict[str, StagingRule]:
    """Return the staging rules for the nine sales and inventory tables."""
    return {
        "stg_stock_ledger": StagingRule(
            "stock_ledger_entry",
            _columns(
                "entry_id",
                f"""{_AUDIT_COLUMNS} posting_date posting_time voucher_type voucher_no item_code warehouse actual_qty
                qty_after_transaction incoming_rate outgoing_rate valuation_rate stock_value
                stock_value_difference batch_no project company fiscal_year""",
            ),
            keep=lambda field: ~field("is_cancelled").isin(*cancelled_values),
            quantity="actual_qty",
        ),
        "stg_sales_order": StagingRule(
            "sales_order",
            _columns(
                "order_id",
                f"{_SALES_HEADER_COLUMNS} delivery_date",
                transaction_date=_ORDER_DATE_EXPR,
                posting_date=_ORDER_DATE_EXPR,
                **_HEADER_TOTALS,
            ),
            keep=is_submitted,
            owner=ParentRef("stg_customer", "customer"),
            quantity="qty",
        ),
        "stg_sales_order_item": StagingRule(
            "sales_order_item",
            _columns(
                "item_id",
                f"{_SALES_LINE_COLUMNS} delivery_date",
                order_id="parent",
                **_LINE_AMOUNTS,
            ),
            owner=ParentRef("stg_sales_order", "order_id"),
            quantity="qty",
        ),
        "stg_sales_invoice": StagingRule(
            "sales_invoice",
            _columns(
                "invoice_id",
                f"{_SALES_HEADER_COLUMNS} cost_center customer_group posting_date due_date po_no po_date return_against",
                is_return="is_return <=> 1",
                **_HEADER_TOTALS,
            ),
            keep=is_submitted,
            quantity="qty",
        ),
        "stg_sales_invoice_item": StagingRule(
            "sales_invoice_item",
            _columns(
                "item_id",
                f"{_SALES_LINE_COLUMNS} cost_center so_detail delivery_note",
                invoice_id="parent",
                **_LINE_AMOUNTS,
            ),
            owner=ParentRef("stg_sales_invoice", "invoice_id"),
            quantity="qty",
        ),
        "stg_customer": StagingRule(
            "customer",
            _columns(
                "customer_id",
                f"""{_AUDIT_COLUMNS} customer_name customer_type customer_group territory email_id mobile_no credit_limit
                market_segment industry""",
            ),
            keep=is_active_customer,
        ),
        "stg_item": StagingRule(
            "item",
            _columns(
                "item_id",
                f"""{_AUDIT_COLUMNS} item_code item_name item_group brand valuation_method weight_per_unit weight_uom
                stock_uom purchase_uom""",
                is_stock="is_stock_item = 1",
                is_sales="is_sales_item = 1",
                is_purchase="is_purchase_item = 1",
                variant_of="coalesce(variant_of, '')",
            ),
        ),
        "stg_item_variant_attribute": StagingRule(
            "item_variant_attribute",
            _columns(
                "assignment_id",
                "attribute attribute_value from_range to_range increment",
                item_code="parent",
                is_numeric="numeric_values = 1",
            ),
            unique=False,
        ),
        "stg_warehouse": StagingRule(
            "warehouse",
            _columns(
                "warehouse_id",
                f"{_AUDIT_COLUMNS} warehouse_name parent_warehouse company city state",
            ),
            keep=lambda field: field("is_group") == 0,
        ),
    }


def manufacturing_procurement_rules() -> dict[str, StagingRule]:
    """Return the rules for the eight manufacturing and procurement tables. Their child row ids are never join keys."""
    return {
        "stg_bom": StagingRule(
            "bom",
            _columns(
                "bom_id",
                f"{_AUDIT_COLUMNS} company",
                item_id="item",
                is_active=f"is_active IN {TRUTHY_VALUES}",
                is_default=f"is_default IN {TRUTHY_VALUES}",
                bom_quantity="quantity",
            ),
            keep=is_active_bom,
            unique=False,
            quantity="bom_quantity",
        ),
        "stg_work_order": StagingRule(
            "work_order",
            _columns(
                "work_order_id",
                f"""{_AUDIT_COLUMNS} bom_no qty produced_qty status planned_start_date planned_end_date actual_start_date
                actual_end_date company""",
                item_code="production_item",
            ),
            keep=is_submitted,
            quantity="qty",
        ),
        "stg_work_order_item": StagingRule(
            "work_order_item",
            _columns(
                "work_order_item_id",
                "item_code item_name required_qty consumed_qty",
                work_order_id="parent",
            ),
            owner=ParentRef("stg_work_order", "work_order_id"),
            unique=False,
            quantity="required_qty",
        ),
        "stg_job_card": StagingRule(
            "job_card",
            _columns(
                "job_card_id",
                f"{_AUDIT_COLUMNS} operation workstation status",
                work_order_id="work_order",
            ),
            keep=is_live_job_card,
            unique=False,
        ),
        "stg_purchase_order": StagingRule(
            "purchase_order",
            _columns(
                "po_id",
                f"{_AUDIT_COLUMNS} supplier transaction_date status company",
                expected_delivery_date="schedule_date",
                grand_total="base_grand_total",
            ),
            keep=is_submitted,
        ),
        "stg_purchase_order_item": StagingRule(
            "purchase_order_item",
            _columns(
                "po_item_id",
                "item_code item_name qty warehouse received_qty billed_qty rate base_rate",
                po_id="parent",
                line_no="idx",
                amount="base_amount",
                expected_delivery_date="schedule_date",
            ),
            owner=ParentRef("stg_purchase_order", "po_id"),
            unique=False,
            quantity="qty",
        ),
        "stg_material_request": StagingRule(
            "material_request",
            _columns(
                "material_request_id",
                f"{_AUDIT_COLUMNS} material_request_type transaction_date status company",
                expected_date="schedule_date",
            ),
            keep=is_submitted,
        ),
        "stg_material_request_item": StagingRule(
            "material_request_item",
            _columns(
                "mr_item_id",
                "item_code item_name qty warehouse ordered_qty",
                material_request_id="parent",
            ),
            owner=ParentRef("stg_material_request", "material_request_id"),
            unique=False,
            quantity="qty",
        ),
    }


def staging_rules(
    cancelled_values: Sequence[str] = CANCELLED_VALUES,
) -> dict[str, StagingRule]:
    """Return the rules for all seventeen staging tables."""
    return sales_inventory_rules(cancelled_values) | manufacturing_procurement_rules()
