import json
from datetime import date
from pathlib import Path

import pytest

from tallyloom.catalog import get_all_queries
from tallyloom.cli import main
from tallyloom.sources.export import ExportSource
from tallyloom.warehouse import tables
from tallyloom.warehouse.storage import open_mart
from tests.support.compare import assert_same_rows
from tests.support.exports import (
    ledger_entry,
    invoice,
    invoice_change,
    line,
    warehouse,
    write_as_text,
    write_file,
)
from tests.support.spark import values

pytestmark = pytest.mark.usefixtures("spark")


def test_every_query_is_listed_and_has_help(capsys):
    for arguments in (["run"], *(["run", name] for name in get_all_queries())):
        with pytest.raises(SystemExit, match="0"):
            main([*arguments, "--help"])
    assert "--item-code" in capsys.readouterr().out


def test_run_passes_options_to_report_and_writes_output(spark, export, target):
    posting_dates = {"V1": "2025-05-01", "V2": "2026-03-01", "V3": "2025-06-01"}
    path = export(
        sales_invoice=[
            invoice(name, posting_date=day, company=name)
            for name, day in posting_dates.items()
        ],
        sales_invoice_item=[
            line(f"on {name}", name, base_net_amount=7) for name in posting_dates
        ],
    )
    options = [
        "--measures",
        "revenue_net",
        "--by",
        "date.month",
        "--period",
        "2025-01-01..2025-12-31",
    ]
    options += [
        "--slicers",
        '{"company": ["V1", "V2"]}',
        "--output",
        target,
        "--output-format",
        "csv",
    ]
    assert main(["run", "ad_hoc_measures", path, *options]) == 0
    assert values(spark.read.csv(target, header=True), "month", "revenue_net") == [
        ("5", "7.000000")
    ]


def test_text_extracts_can_be_loaded_stage_by_stage(
    spark, messy_export, messy_warehouse, tmp_path, target
):
    source = ExportSource(spark, messy_export)
    for name in source.names():
        write_as_text(source.read(name), str(tmp_path / "extracts" / name), "json")
    assert main(["extract", str(tmp_path / "extracts"), target, "--kind", "json"]) == 0
    assert main(["stage", target]) == 0
    assert (
        main(
            [
                "build",
                target,
                "--as-of",
                "2026-03-14",
                "--tables",
                tables.PURCHASE_READINESS,
            ]
        )
        == 0
    )
    actual, expected = (
        open_mart(spark, path).table(tables.PURCHASE_READINESS)
        for path in (target, messy_warehouse)
    )
    assert_same_rows(
        actual.drop(tables.LOAD_TIME_COL), expected.drop(tables.LOAD_TIME_COL)
    )


def test_only_resumed_or_partial_builds_preserve_as_of_date(
    spark, empty_export, target
):
    assert main(["refresh", empty_export, target, "--as-of", "2001-02-03"]) == 0
    for options, preserves_as_of in (
        (["--resume"], True),
        (["--tables", tables.DIM_DATE], True),
        ([], False),
    ):
        assert main(["build", target, *options]) == 0
        assert (open_mart(spark, target).as_of == date(2001, 2, 3)) == preserves_as_of


def test_strict_refresh_completes_load_before_failing_validation(
    spark, empty_export, target, caplog
):
    start_date = date.today()
    assert main(["refresh", empty_export, target, "--strict"]) == 1
    assert "5 of the checks failed" in caplog.text
    assert open_mart(spark, target).as_of >= start_date
    assert main(["validate", target]) == 1


def test_warehouse_can_be_inspected_queried_and_published(
    messy_warehouse, database_url, tmp_path, capsys
):
    connection_file = tmp_path / "bi.json"
    connection_file.write_text(json.dumps({"url": database_url, "schema": "mart"}))
    for command, *arguments in (
        ["status"],
        ["sql", "SELECT count(*) FROM dim_date"],
        ["publish", str(connection_file), "--tables", "dim_date"],
    ):
        assert main([command, messy_warehouse, *arguments]) == 0
        assert "4018" in capsys.readouterr().out


def test_registered_tables_are_queryable_by_qualified_name(spark, messy_warehouse):
    assert main(["register", messy_warehouse]) == 0
    assert values(spark.sql("SELECT count(*) FROM mart.dim_date")) == [4018]


def test_missing_warehouse_is_reported_without_traceback(target, caplog):
    assert main(["status", target]) == 1
    assert "holds no complete table" in caplog.text


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("follow-invoices change_log snapshot", "V7"),
        ("follow-invoice-lines sales_invoice sales_invoice_item", "L1"),
        ("follow-stock-balances stock_ledger_entry", "Zero Stock"),
        ("follow-stock-flow stock_ledger_entry snapshot", "2026-02-23"),
    ],
)
def test_streams_process_available_data_and_terminate(
    export, tmp_path, target, capsys, command, shown
):
    feeds = {
        "change_log": invoice_change(1, "2026-03-20", "V7", docstatus=1),
        "sales_invoice": invoice(),
        "sales_invoice_item": line("L1", "V1"),
        "stock_ledger_entry": ledger_entry("E1"),
    }
    for table, row in feeds.items():
        write_file(Path(tmp_path, table, "0.parquet"), table, [row])
    paths = {table: str(tmp_path / table) for table in feeds} | {
        "snapshot": export(warehouse_master=[warehouse()])
    }
    name, *inputs = command.split()
    assert main([name, *map(paths.get, inputs), target]) == 0
    assert shown in capsys.readouterr().out
