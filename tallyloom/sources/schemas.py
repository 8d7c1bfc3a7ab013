"""Raw table schema definitions and schema enforcement for incoming tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tallyloom.errors import MissingColumnsError


@dataclass(frozen=True)
class RawSchema:
    """The columns that the warehouse requires from a table, plus optional columns that are cast if present."""

    required_ddl: str
    optional_ddl: str = ""

    @cached_property
    def required(self) -> StructType:
        """The columns that must be present."""
        return StructType.fromDDL(self.required_ddl)

    @cached_property
    def declared(self) -> StructType:
        """All columns with a declared type."""
        return StructType.fromDDL(
            ", ".join(filter(None, (self.required_ddl, self.optional_ddl)))
        )


_DOCUMENT_DDL = "name string, creation timestamp_ntz, modified timestamp_ntz"
_SALES_HEADER_DDL = f"""{_DOCUMENT_DDL}, docstatus int, customer string, customer_name string,
    base_net_total decimal(18,6), base_total_taxes_and_charges decimal(18,6), base_grand_total decimal(18,6),
    total_qty decimal(18,6), currency string, company string, territory string, project string, status string"""
_LINE_DDL = "name string, parent string, item_code string, item_name string"
_SALES_LINE_DDL = f"""{_LINE_DDL}, brand string, item_group string, qty decimal(18,6), uom string, rate decimal(18,6),
    base_rate decimal(18,6), discount_percentage decimal(18,6), base_amount decimal(18,6),
    base_net_amount decimal(18,6), warehouse string"""
_SALES_LINE_OPTIONAL_DDL = "idx int, base_net_rate decimal(18,6), amount decimal(18,6), net_amount decimal(18,6)"
_PURCHASE_HEADER_DDL = f"{_DOCUMENT_DDL}, docstatus int, transaction_date date, schedule_date date, status string, company string"

RAW_SCHEMAS = {
    "stock_ledger_entry": RawSchema(
        f"""{_DOCUMENT_DDL}, posting_date date, posting_time string, voucher_type string, voucher_no string,
        item_code string, warehouse string, actual_qty decimal(18,6), qty_after_transaction decimal(18,6),
        incoming_rate decimal(18,6), outgoing_rate decimal(18,6), valuation_rate decimal(18,6),
        stock_value decimal(18,6), stock_value_difference decimal(18,6), batch_no string, project string,
        company string, is_cancelled string, fiscal_year string"""
    ),
    "sales_order": RawSchema(
        f"{_SALES_HEADER_DDL}, transaction_date date, order_date date, delivery_date date",
        "posting_date date",
    ),
    "sales_order_item": RawSchema(
        f"{_SALES_LINE_DDL}, delivery_date date", _SALES_LINE_OPTIONAL_DDL
    ),
    "sales_invoice": RawSchema(
        f"""{_SALES_HEADER_DDL}, cost_center string, customer_group string, posting_date date, due_date date,
        po_no string, po_date date, is_return int, return_against string""",
        "modified_by string, owner string, conversion_rate decimal(21,9), campaign string",
    ),
    "sales_invoice_item": RawSchema(
        f"{_SALES_LINE_DDL}, cost_center string, so_detail string, delivery_note string",
        f"{_SALES_LINE_OPTIONAL_DDL}, discount_amount decimal(18,6)",
    ),
    "customer": RawSchema(
        f"""{_DOCUMENT_DDL}, customer_name string, customer_type string, customer_group string, territory string,
        disabled int, is_internal_customer int, email_id string, mobile_no string, credit_limit decimal(18,6),
        market_segment string, industry string"""
    ),
    "item": RawSchema(
        f"""{_DOCUMENT_DDL}, item_code string, item_name string, item_group string, brand string, is_stock_item int,
        is_sales_item int, is_purchase_item int, valuation_method string, weight_per_unit decimal(18,6),
        weight_uom string, stock_uom string, purchase_uom string, variant_of string""",
        "docstatus int",
    ),
    "bom": RawSchema(
        f"""{_DOCUMENT_DDL}, docstatus int, is_active string, is_default string, quantity decimal(18,6),
        company string, item string"""
    ),
    "item_attribute": RawSchema(
        f"{_DOCUMENT_DDL}, attribute_name string", "docstatus int"
    ),
    "item_attribute_value": RawSchema(
        "name string, parent string, attribute_value string", "idx int"
    ),
    "item_variant_attribute": RawSchema(
        """name string, parent string, attribute string, attribute_value string, numeric_values int,
        from_range decimal(18,6), to_range decimal(18,6), increment decimal(18,6)""",
        "idx int",
    ),
    "warehouse": RawSchema(
        f"""{_DOCUMENT_DDL}, warehouse_name string, parent_warehouse string, company string, is_group int,
        city string, state string""",
        "disabled int",
    ),
    "work_order": RawSchema(
        f"""{_DOCUMENT_DDL}, docstatus int, production_item string, bom_no string, qty decimal(18,6),
        produced_qty decimal(18,6), status string, planned_start_date date, planned_end_date date,
        actual_start_date date, actual_end_date date, company string"""
    ),
    "work_order_item": RawSchema(
        f"{_LINE_DDL}, required_qty decimal(18,6), consumed_qty decimal(18,6)"
    ),
    "job_card": RawSchema(
        f"{_DOCUMENT_DDL}, docstatus int, operation string, workstation string, status string, work_order string"
    ),
    "purchase_order": RawSchema(
        f"{_PURCHASE_HEADER_DDL}, supplier string, base_grand_total decimal(18,6)"
    ),
    "purchase_order_item": RawSchema(
        f"""{_LINE_DDL}, idx int, qty decimal(18,6), warehouse string, received_qty decimal(18,6),
        billed_qty decimal(18,6), rate decimal(18,6), base_rate decimal(18,6), base_amount decimal(18,6),
        schedule_date date"""
    ),
    "material_request": RawSchema(
        f"{_PURCHASE_HEADER_DDL}, material_request_type string"
    ),
    "material_request_item": RawSchema(
        f"{_LINE_DDL}, qty decimal(18,6), warehouse string, ordered_qty decimal(18,6)"
    ),
}

# Spark parses "2026" or "2026-03-14 oops" as a date, so require strings to match the full format.
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    f"^{_DATE_PATTERN}([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]{{1,6}}0*)?)?)?$"
)


def change_log_schema() -> StructType:
    """Return the change feed schema. Each after-image omits ``name`` and ``modified``, which are top-level columns."""
    schema = StructType.fromDDL(
        "change_id bigint, doctype string, name string, op string, modified timestamp_ntz, captured_at timestamp_ntz"
    )
    for column, table in (
        ("invoice_row", "sales_invoice"),
        ("customer_row", "customer"),
    ):
        fields = [
            field
            for field in RAW_SCHEMAS[table].declared
            if field.name not in ("name", "modified")
        ]
        schema.add(column, StructType(fields))
    return schema


def require_columns(
    source: str, actual_cols: Collection[str], required_cols: Iterable[str]
) -> None:
    """Raise ``MissingColumnsError`` if a table or file lacks any required column."""
    if missing := [name for name in required_cols if name not in actual_cols]:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def conform_to_raw_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast a table to its declared raw schema, matching columns by name and preserving extra columns.

    A missing required column raises ``MissingColumnsError`` before any row is read. A value that is
    invalid for its type fails the job that reads it, whether or not the session runs in ANSI mode.
    """
    schema = RAW_SCHEMAS[table]
    source_types = {field.name: field.dataType for field in df.schema}
    require_columns(table, source_types, schema.required.names)
    casts = {
        field.name: F.expr(
            _checked_cast(table, field.name, source_types[field.name], field.dataType)
        )
        for field in schema.declared
        if source_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(casts) if casts else df


def _checked_cast(
    table: str, column: str, source_type: DataType, target_type: DataType
) -> str:
    """Build a SQL expression that casts a column and raises on values that the cast would lose or corrupt."""
    cast_expr = f"try_cast({column} AS {target_type.simpleString()})"
    is_valid = f"{cast_expr} IS NOT NULL"
    if isinstance(source_type, StringType) and isinstance(target_type, DecimalType):
        is_valid = f"{cast_expr} = try_cast({column} AS decimal(38,18))"
    elif isinstance(source_type, StringType) and isinstance(
        target_type, DateType | TimestampNTZType
    ):
        is_valid += f" AND {column} RLIKE '{_TIMESTAMP_PATTERN}'"
    error_message = f"concat('{table}.{column} is not a {target_type.simpleString()}: ', cast({column} AS string))"
    return (
        f"if({column} IS NULL OR {is_valid}, {cast_expr}, raise_error({error_message}))"
    )
