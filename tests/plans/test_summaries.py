from pathlib import Path

from tallyloom.plans.queries import aggregate_sales_mart, refresh_stock_aggregates
from tallyloom.plans.summaries import SALES_SUMMARY, STOCK_SUMMARY
from tallyloom.sources.folder import TableFolder
from tests.support.compare import assert_same_rows
from tests.support.exports import ledger_entry, invoice, item, line
from tests.support.spark import values


def test_refresh_overwrites_only_month_partitions_with_new_entries(
    spark, export, target
):
    def make_movement(name, month, created_at):
        return ledger_entry(
            name, posting_date=f"2025-{month}-15", creation=created_at, actual_qty=1
        )

    def refresh(entries):
        summary_df = refresh_stock_aggregates(
            spark, export(stock_ledger_entry=entries), target
        )
        return sorted(
            values(summary_df.selectExpr("month(month_start)", "qty_in", "refreshed"))
        )

    def list_november_files():
        return set(
            Path(
                TableFolder(spark, target).directory(STOCK_SUMMARY),
                "month_start=2025-11-01",
            ).iterdir()
        )

    initial_entries = [
        make_movement("E1", "10", "2025-10-15"),
        make_movement("E2", "11", "2025-11-15"),
    ]
    assert refresh(initial_entries) == [(10, 1, False), (11, 1, False)]
    files_before = list_november_files()
    for _ in range(2):
        new_entries = [
            make_movement("backdated", "10", "2026-01-01"),
            make_movement("unstamped", "12", None),
        ]
        assert refresh(initial_entries + new_entries) == [
            (10, 2, True),
            (11, 1, False),
            (12, 1, True),
        ]
    assert list_november_files() == files_before


def test_sales_summary_is_partitioned_by_grain_and_period(spark, export, target):
    invoices = [
        invoice(f"V{month}", posting_date=f"2026-0{month}-05") for month in (1, 2, 4)
    ]
    lines = [line(f"L{month}", f"V{month}", base_net_amount=10) for month in (1, 2, 4)]
    aggregate_sales_mart(
        spark, export(sales_invoice=invoices, sales_invoice_item=lines), target
    )
    directory = TableFolder(spark, target).directory(SALES_SUMMARY)
    quarter_df = spark.read.parquet(
        f"{directory}/grain=quarter/period_start=2026-01-01"
    )
    assert values(quarter_df, "revenue_net", "invoice_count", "customer_count") == [
        (20, 2, 1)
    ]


def test_refresh_from_changed_export_matches_rebuild_and_rerun_is_noop(
    spark, export, target
):
    def make_movement(name, month, qty, **columns):
        return ledger_entry(
            name,
            posting_date=f"2025-{month:02}-15",
            creation="2025-12-01",
            actual_qty=qty,
            **columns,
        )

    unchanged = [
        make_movement("kept", 1, 5),
        make_movement("regrouped", 5, 1, item_code="I2"),
        make_movement("quiet", 6, 1),
    ]
    old = [
        make_movement("cancelled", 1, 7),
        make_movement("purged", 2, 1),
        make_movement("redated", 3, 2),
    ]
    new = [
        make_movement("cancelled", 1, 7, is_cancelled="Yes"),
        make_movement("redated", 4, 2),
    ]
    refresh_stock_aggregates(
        spark,
        export(stock_ledger_entry=unchanged + old, item_master=[item("I2")]),
        target,
    )
    updated_export = export(
        stock_ledger_entry=unchanged + new, item_master=[item("I2", item_group="Coats")]
    )
    summary_df = refresh_stock_aggregates(spark, updated_export, target)
    expected = [
        (1, None, 5, True),
        (4, None, 2, True),
        (5, "Coats", 1, True),
        (6, None, 1, False),
    ]
    assert (
        sorted(
            values(
                summary_df.selectExpr(
                    "month(month_start)", "item_group", "qty_in", "refreshed"
                )
            )
        )
        == expected
    )
    assert_same_rows(
        summary_df.drop("refreshed"),
        refresh_stock_aggregates(spark, updated_export).drop("refreshed"),
    )
    assert set(
        refresh_stock_aggregates(spark, updated_export, target).inputFiles()
    ) == set(summary_df.inputFiles())
