from datetime import date, datetime

import pytest

from tallyloom.errors import StepFailedError
from tallyloom.plans.build import build_mart
from tallyloom.plans.queries import build_fact_sales_invoice_line
from tallyloom.quality.load import get_load_freshness
from tallyloom.sources.folder import TableFolder
from tallyloom.warehouse.storage import DEFAULT_AS_OF, open_mart, open_staging
from tallyloom.warehouse.tables import (
    DIM_CUSTOMER,
    DIM_ITEM,
    DIM_WAREHOUSE,
    LOAD_TIME_COL,
    MOVEMENTS,
    SHORTAGES,
    WORK_ORDER_READINESS,
)
from tests.support.compare import assert_same_rows
from tests.support.exports import customer, invoice, line, write_export
from tests.support.spark import inject_read_failure, collect_by_key

TABLE_NAMES = (DIM_ITEM, DIM_WAREHOUSE, MOVEMENTS, SHORTAGES, WORK_ORDER_READINESS)


class FolderFailingOnShortages(TableFolder):
    def replace(self, name, rows, *args, **options):
        return super().replace(
            name,
            inject_read_failure(rows) if name == SHORTAGES else rows,
            *args,
            **options
        )


@pytest.fixture
def build(spark, cleaned_messy_export, target):
    """Build the mart at the given hour and return the load hour of each complete table."""

    def run_build(
        hour, names=TABLE_NAMES, as_of=DEFAULT_AS_OF, folder_cls=TableFolder, **options
    ):
        staging = open_staging(spark, cleaned_messy_export)
        mart_folder = folder_cls(spark, target)
        build_mart(
            staging,
            mart_folder,
            as_of,
            names=names,
            load_time=datetime(2026, 3, 14, hour),
            **options
        )
        load_times = collect_by_key(
            get_load_freshness(mart_folder.read_all()), "table_name", "last_load"
        )
        return {name: load_time.hour for name, load_time in load_times.items()}

    return run_build


def test_resume_builds_only_unfinished_tables(spark, build, target, messy_warehouse):
    build(1)
    with pytest.raises(StepFailedError, match=SHORTAGES):
        build(2, folder_cls=FolderFailingOnShortages, at_once=1)
    assert build(3, resume=True) == dict(zip(TABLE_NAMES, (2, 2, 2, 3, 3), strict=True))
    resumed = TableFolder(spark, target)
    uninterrupted = open_mart(spark, messy_warehouse)
    for name in TABLE_NAMES:
        assert_same_rows(
            resumed.read(name).drop(LOAD_TIME_COL),
            uninterrupted.table(name).drop(LOAD_TIME_COL),
        )


def test_resume_rebuilds_when_as_of_date_changes(build):
    build(1, [DIM_CUSTOMER])
    assert build(2, [DIM_CUSTOMER], resume=True) == {DIM_CUSTOMER: 1}
    assert build(3, [DIM_CUSTOMER], date(2026, 3, 15), resume=True) == {DIM_CUSTOMER: 3}


def test_fact_reuses_stored_dimensions_and_builds_missing_ones(build):
    build(1, [DIM_ITEM])
    assert build(2, [SHORTAGES]) == {DIM_ITEM: 1, DIM_WAREHOUSE: 2, SHORTAGES: 2}


def test_rebuilds_tables_that_would_become_stale(build):
    build(1, [DIM_CUSTOMER, WORK_ORDER_READINESS])
    assert build(2, [DIM_ITEM]) == {
        DIM_CUSTOMER: 1,
        DIM_ITEM: 2,
        WORK_ORDER_READINESS: 2,
    }
    assert set(build(3, [DIM_CUSTOMER], date(2026, 3, 15)).values()) == {3}


def test_rebuilds_fact_with_stale_keys_after_failed_build(build):
    build(1, [SHORTAGES])
    with pytest.raises(StepFailedError, match=SHORTAGES):
        build(2, [DIM_ITEM], folder_cls=FolderFailingOnShortages)
    assert build(3, [DIM_CUSTOMER]) == {
        DIM_CUSTOMER: 3,
        DIM_ITEM: 2,
        DIM_WAREHOUSE: 1,
        SHORTAGES: 3,
    }


def test_rejects_unknown_tables(build):
    with pytest.raises(ValueError, match="fact_weather"):
        build(1, ["fact_weather"])


@pytest.mark.parametrize("second_folder", ["first", "second"])
def test_fact_from_newer_export_rebuilds_dimensions(
    spark, tmp_path, target, second_folder
):
    for folder, customer_ids in (("first", ["C2"]), (second_folder, ["C1", "C2"])):
        source = write_export(
            tmp_path / folder,
            customer_master=[customer(name) for name in customer_ids],
            sales_invoice=[invoice(name, customer=name) for name in customer_ids],
            sales_invoice_item=[line(name, name) for name in customer_ids],
        )
        fact_df = build_fact_sales_invoice_line(spark, source, target)
    assert collect_by_key(fact_df, "invoice_id", "customer_key") == {"C1": 1, "C2": 2}
    assert_same_rows(fact_df, build_fact_sales_invoice_line(spark, source))
