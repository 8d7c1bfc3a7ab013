import pytest
from pyspark.errors import AnalysisException

from tallyloom.plans.publish import SENSITIVE_COLUMNS, publish_restricted
from tallyloom.sources.folder import TableFolder
from tallyloom.warehouse import tables
from tallyloom.warehouse.storage import WarehouseFolders, open_mart
from tests.support.compare import assert_same_rows
from tests.support.spark import values


def test_restricted_mart_excludes_other_territories_and_sensitive_columns(
    spark, messy_warehouse, target
):
    mart = open_mart(spark, messy_warehouse)
    folder = TableFolder(spark, target)
    publish_restricted(mart, folder, ["North"])
    north_customer_ids = set(
        values(mart.customers("territory").filter("territory = 'North'"), "customer")
    )
    published = folder.read_all()
    assert set(published) == {
        tables.DIM_CUSTOMER,
        tables.INVOICE_LINES,
        tables.ORDER_LINES,
    }
    assert not any(
        set(df.columns) & set(SENSITIVE_COLUMNS) for df in published.values()
    )
    assert (
        set(values(published.pop(tables.DIM_CUSTOMER), "customer_id"))
        == north_customer_ids
    )
    for name, df in published.items():
        unrestricted_df = mart.table(name)
        assert not df.isEmpty()
        assert_same_rows(
            df,
            unrestricted_df.filter(unrestricted_df.customer.isin(north_customer_ids)),
        )


def test_catalog_registration_is_idempotent(spark, messy_warehouse):
    folders = WarehouseFolders(spark, messy_warehouse)
    for _ in range(2):
        folders.register("erp_")
    assert_same_rows(
        spark.sql("SELECT * FROM erp_mart.fact_stock_movement"),
        folders.mart.read(tables.MOVEMENTS),
    )
    assert_same_rows(
        spark.sql("SELECT * FROM erp_staging.stg_item"),
        folders.staging.read("stg_item"),
    )


def test_register_does_not_drop_managed_table_with_same_name(spark, target):
    folder = TableFolder(spark, target)
    folder.replace("budget", spark.range(1))
    spark.range(5).write.saveAsTable("default.budget")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        folder.register("default")
    assert spark.table("default.budget").count() == 5
