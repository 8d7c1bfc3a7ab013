"""Tests that a load reuses metrics collected on write instead of rescanning tables."""

import pytest

from tallyloom.plans.build import build_mart
from tallyloom.plans.stage import validate_no_id_collisions
from tallyloom.quality.load import sample_stock_facts, validate_load
from tallyloom.sources.export import EXPORT_MAPPINGS, ExportSource
from tallyloom.sources.folder import TableFolder
from tallyloom.warehouse import tables
from tallyloom.warehouse.derived import DerivedMart
from tallyloom.warehouse.storage import WarehouseFolders
from tests.support.compare import assert_same_rows
from tests.support.exports import ledger_entry
from tests.support.spark import count_scanned_rows, values


@pytest.fixture(scope="module")
def folders(spark, messy_warehouse):
    return WarehouseFolders(spark, messy_warehouse)


@pytest.fixture
def stored_movements(spark, mart, target):
    def build_movements(ids):
        derived = mart(stock_ledger_entry=[ledger_entry(name) for name in ids])
        return build_mart(
            derived.staging,
            TableFolder(spark, target),
            derived.as_of,
            names=[tables.MOVEMENTS],
        )

    return build_movements


@pytest.mark.parametrize(
    ("name", "staged"),
    [(tables.MOVEMENTS, "stg_stock_ledger"), (tables.ITEM_READINESS, "stg_item")],
)
def test_surrogate_key_generation_scans_one_staging_table_twice(
    spark, folders, name, staged
):
    stored = folders.open()
    derived = DerivedMart(stored.staging, stored.as_of)
    assert count_scanned_rows(
        spark, lambda: derived.prepare(name)
    ) == 2 * folders.staging.row_count(staged)


def test_reported_row_counts_match_recount(folders):
    assert_same_rows(
        folders.validation.read("load_checks"), validate_load(folders.open())
    )


def test_validation_rescans_ledger_only_without_write_counts(folders):
    layers = folders.raw, folders.staging, folders.mart
    write_counts = {
        name: layer.row_count(name) for layer in layers for name in layer.names()
    }
    post_load_files, standalone_files = (
        " ".join(validate_load(folders.open(), counts).inputFiles())
        for counts in (write_counts, None)
    )
    for name in (
        "stock_ledger_entry",
        "stg_stock_ledger",
        tables.MOVEMENTS,
        tables.ORDER_LINES,
    ):
        assert name in standalone_files and name not in post_load_files


def test_collision_check_skips_sources_unchanged_by_cleaning(spark, folders, tmp_path):
    missing_source = ExportSource(spark, str(tmp_path / "gone"))
    assert (
        count_scanned_rows(
            spark,
            lambda: validate_no_id_collisions(
                missing_source, folders.open().staging, unchanged=EXPORT_MAPPINGS
            ),
        )
        == 0
    )


def test_sampling_stored_fact_avoids_full_scan(spark, stored_movements):
    ids = [f"E{i:05}" for i in range(8000)]
    sample_df = sample_stock_facts(stored_movements(reversed(ids)))
    assert count_scanned_rows(spark, sample_df.collect) < len(ids) / 2
    assert values(sample_df, "entry_id") == ids[:10]


@pytest.mark.parametrize(
    ("ids", "first"),
    [
        ([], []),
        (["E3", None, "E1", "E2"], ["E1", "E2"]),
        (["E2", "E1", "E3", "E2", "E2"], ["E1", "E2", "E2", "E2"]),
    ],
)
def test_sampling_handles_empty_fact_and_null_or_duplicate_ids(
    stored_movements, ids, first
):
    assert values(sample_stock_facts(stored_movements(ids), 3), "entry_id") == first
