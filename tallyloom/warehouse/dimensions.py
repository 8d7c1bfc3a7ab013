"""Builders for the five dimension tables. The mart adds their surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import (
    DATE_ATTRIBUTES,
    DEFAULT_CALENDAR,
    Period,
    date_attributes,
)


def dim_date(spark: SparkSession, calendar: Period = DEFAULT_CALENDAR) -> DataFrame:
    """Return one row per calendar day."""
    offsets_df = spark.range((calendar.last - calendar.first).days + 1, numPartitions=1)
    dates_df = offsets_df.select(
        F.date_add(F.lit(calendar.first), offsets_df.id.cast("int")).alias("day")
    )
    return dates_df.select(*date_attributes("day", *DATE_ATTRIBUTES))


def dim_customer(customers: DataFrame) -> DataFrame:
    """Return one row per active external customer."""
    return customers.drop("creation", "modified")


def dim_item(items: DataFrame) -> DataFrame:
    """Return one row per item. Documents reference items by ``item_code``, which may be null or duplicated."""
    identity_columns = ("item_id", "item_code", "item_name", "item_group", "brand")
    role_columns = ("is_stock", "is_sales", "is_purchase")
    inventory_columns = (
        "valuation_method",
        "weight_per_unit",
        "weight_uom",
        "stock_uom",
        "purchase_uom",
    )
    return items.selectExpr(
        *identity_columns, *role_columns, *inventory_columns, "variant_of"
    )


def dim_item_attribute(assignments: DataFrame) -> DataFrame:
    """Return one row per assignment of an attribute value to an item code, including duplicates."""
    attribute_columns = ("item_code", "attribute", "attribute_value", "is_numeric")
    return assignments.selectExpr(
        *attribute_columns, "from_range", "to_range", "increment", "assignment_id"
    )


def dim_warehouse(warehouses: DataFrame) -> DataFrame:
    """Return one row per warehouse that can hold stock, including disabled warehouses."""
    return warehouses.drop("creation", "modified")
