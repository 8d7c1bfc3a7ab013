"""Streaming results must match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyloom.errors import MissingColumnsError
from tallyloom.sources.export import ExportSource
from tallyloom.sources.folder import TableFolder
from tallyloom.streaming.invoices import InvoiceLineFacts, InvoiceReplica
from tallyloom.streaming.job import FileFeed
from tallyloom.streaming.stock import StockBalances, WeeklyStockFlow
from tallyloom.warehouse.storage import open_mart
from tallyloom.warehouse.tables import INVOICE_LINES
from tests.support.compare import assert_same_rows
from tests.support.exports import (
    ledger_entry,
    invoice,
    invoice_change,
    line,
    read_file,
    write_file,
)
from tests.support.spark import collect_by_key, values


@pytest.fixture
def deliver(tmp_path):
    """Return a function that adds a file of rows to a table's feed and returns the feed (one file per micro-batch)."""
    file_counter = count()

    def add_file(table, rows):
        write_file(tmp_path / table / f"{next(file_counter)}.parquet", table, rows)
        return FileFeed(str(tmp_path / table), files_per_batch=1)

    return add_file


def split_into_random_batches(rows):
    shuffled_rows = random.Random(19).sample(rows, len(rows))
    return [shuffled_rows[start::3] for start in range(3)]


def run_with_simulated_crash(job, batches, start_query):
    """Run the job once per batch, simulating a crash just before the second batch is committed to the checkpoint."""
    for batch_id, batch in enumerate(batches):
        start_query(batch).awaitTermination()
        if batch_id == 1:
            for commit_file in ("1", ".1.crc"):
                Path(job.path, "_checkpoint", "commits", commit_file).unlink()


def read_active_ledger_entries(export_path):
    return [
        row
        for row in read_file(export_path, "stock_ledger_entry")
        if row["is_cancelled"] not in ("Yes", None)
    ]


def test_stock_balances(spark, messy_export, deliver, target):
    job = StockBalances(spark, target)
    ledger = read_file(messy_export, "stock_ledger_entry")
    run_with_simulated_crash(
        job,
        split_into_random_batches(ledger),
        lambda batch: job.start(deliver("stock_ledger_entry", batch)),
    )

    entries_by_position = defaultdict(list)
    for row in read_active_ledger_entries(messy_export):
        entries_by_position[row["item_code"], row["warehouse"]].append(row)
    expected = Counter()
    for position, entries in entries_by_position.items():
        latest = max(
            entries, key=lambda row: (row["posting_date"] or date.max, row["name"])
        )
        qty = latest["qty_after_transaction"]
        status = "Zero Stock" if not qty else "Negative" if qty < 0 else "Available"
        if None not in position:
            expected[
                *position,
                len(entries),
                latest["name"],
                latest["posting_date"],
                qty,
                status,
            ] += 1
    assert Counter(values(job.read())) == expected


def test_weekly_stock_flow(spark, messy_export, deliver, target):
    job = WeeklyStockFlow(spark, target)
    ledger = read_file(messy_export, "stock_ledger_entry")
    warehouses_df = open_mart(spark, messy_export).warehouses("warehouse_name")
    run_with_simulated_crash(
        job,
        split_into_random_batches(ledger),
        lambda batch: job.start(deliver("stock_ledger_entry", batch), warehouses_df),
    )

    warehouse_names = collect_by_key(warehouses_df, "warehouse", "warehouse_name")
    weekly_quantities = defaultdict(list)
    for row in read_active_ledger_entries(messy_export):
        day = row["posting_date"]
        warehouse = row["warehouse"]
        if warehouse in warehouse_names and day and 2020 <= day.year <= 2030:
            weekly_quantities[
                day - timedelta(day.weekday()), warehouse, warehouse_names[warehouse]
            ].append(row["actual_qty"] or 0)
    expected = Counter(
        (
            *key,
            len(quantities),
            sum(qty for qty in quantities if qty > 0),
            sum(qty for qty in quantities if qty < 0),
        )
        for key, quantities in weekly_quantities.items()
    )
    assert Counter(values(job.read())) == expected


def test_running_job_writes_only_updated_positions(spark, deliver, target):
    job = StockBalances(spark, target, interval="100 milliseconds")
    first_batch = [
        ledger_entry("E1", qty_after_transaction=5),
        ledger_entry("E2", warehouse="W2"),
    ]
    query = job.start(deliver("stock_ledger_entry", first_batch))
    try:
        query.processAllAvailable()
        deliver(
            "stock_ledger_entry",
            [ledger_entry("E3", posting_date="2026-02-01", qty_after_transaction=-1)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.table.read_version(1), "warehouse") == ["W1"]
    assert collect_by_key(job.read(), "warehouse", "entry_count", "current_qty") == {
        "W1": (2, 5),
        "W2": (1, None),
    }


def test_balances_use_rocksdb_state_store_without_changing_session_conf(
    spark, deliver, target
):
    query = StockBalances(spark, target).start(
        deliver("stock_ledger_entry", [ledger_entry("E1")])
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_invoice_replica(spark, messy_export, deliver, target):
    job = InvoiceReplica(spark, target)
    changes = read_file(messy_export, "change_log")
    snapshot_df = ExportSource(spark, messy_export).read("sales_invoice")
    run_with_simulated_crash(
        job,
        split_into_random_batches(changes),
        lambda batch: job.start(deliver("change_log", batch), snapshot_df),
    )

    versions = [
        (row["modified"] or datetime.min, -1, row["name"], row)
        for row in snapshot_df.collect()
    ]
    rejected_ids = []
    for change in changes:
        after_image = None if change["op"] == "delete" else change["invoice_row"]
        if change["doctype"] != "Sales Invoice":
            continue
        if change["modified"] and (after_image or change["op"] == "delete"):
            versions.append(
                (change["modified"], change["change_id"], change["name"], after_image)
            )
        else:
            rejected_ids.append(change["change_id"])
    latest = {
        name: row for *_, name, row in sorted(versions, key=lambda version: version[:2])
    }
    expected = {
        name: (row["customer"], row["base_net_total"], row["docstatus"])
        for name, row in latest.items()
        if row
    }
    assert (
        collect_by_key(job.read(), "invoice_id", "customer", "net_total", "docstatus")
        == expected
    )
    assert sorted(values(job.rejected.read(), "change_id")) == sorted(rejected_ids)


def test_late_update_does_not_restore_deleted_invoice(spark, mart, deliver, target):
    job = InvoiceReplica(spark, target)
    snapshot_df = mart(sales_invoice=[invoice()]).staging.raw("sales_invoice")
    for change in (
        invoice_change(2, "2026-03-20", op="delete"),
        invoice_change(1, "2026-03-19", docstatus=1),
    ):
        job.start(deliver("change_log", [change]), snapshot_df).awaitTermination()
        assert job.read().isEmpty()


def test_invoice_line_facts(spark, messy_export, deliver, target):
    job = InvoiceLineFacts(spark, target)
    source_tables = ("sales_invoice", "sales_invoice_item")
    batches = zip(
        *(
            split_into_random_batches(read_file(messy_export, table))
            for table in source_tables
        ),
        strict=True,
    )
    run_with_simulated_crash(
        job, batches, lambda batch: job.start(*map(deliver, source_tables, batch))
    )
    assert_same_rows(
        job.read(),
        open_mart(spark, messy_export).rows(INVOICE_LINES).select(job.read().columns),
    )


def test_line_is_buffered_until_header_arrives(spark, deliver, target):
    def run_batch(headers, lines):
        job.start(
            deliver("sales_invoice", headers), deliver("sales_invoice_item", lines)
        ).awaitTermination()
        return values(job.read(), "item_id"), sorted(
            values(job.waiting_lines(), "item_id")
        )

    job = InvoiceLineFacts(spark, target)
    assert run_batch(
        [], [line("L1", "V1"), line("L2", "draft"), line("L3", "never")]
    ) == ([], ["L1", "L2", "L3"])
    assert run_batch([invoice("V1"), invoice("draft", docstatus=0)], []) == (
        ["L1"],
        ["L3"],
    )


def test_buffered_line_is_stored_and_emitted_once_despite_duplicate_header(
    spark, deliver, target
):
    job = InvoiceLineFacts(spark, target)
    for headers, lines in (
        ([], [line("L1", "V1"), line("L2", "never")]),
        ([invoice("V1")], []),
        ([invoice("V1")], []),
    ):
        job.start(
            deliver("sales_invoice", headers), deliver("sales_invoice_item", lines)
        ).awaitTermination()
    buffer_folder = TableFolder(spark, f"{target}/early_lines")
    assert [buffer_folder.row_count(name) for name in buffer_folder.names()] == [
        2,
        0,
        0,
    ]
    assert values(job.read(), "item_id") == ["L1"]


def test_small_batch_skips_unrelated_invoice_files(spark, mart, deliver, target):
    template_df = mart(sales_invoice=[invoice()]).staging.raw("sales_invoice")
    snapshot_df = template_df.selectExpr(
        "* EXCEPT (name)", "explode(sequence(100000, 899999)::array<string>) AS name"
    )
    job = InvoiceReplica(spark, target)
    job.start(deliver("change_log", []), snapshot_df).awaitTermination()
    _, *unrelated_files = sorted(
        Path(target, "invoices", "0000000000").rglob("*.parquet")
    )
    for path in unrelated_files:
        path.write_text(
            "deliberately unreadable, so that a batch that opens this file fails"
        )
    change = invoice_change(1, "2026-03-20", name="100001", docstatus=2)
    job.start(deliver("change_log", [change]), snapshot_df).awaitTermination()
    assert len(unrelated_files) >= 3
    assert values(job.table.read_version(2), "invoice_id", "docstatus") == [
        ("100001", 2)
    ]


def test_job_fails_on_file_missing_required_column(spark, deliver, target):
    feed = deliver("stock_ledger_entry", [ledger_entry("E1")])
    query = StockBalances(spark, target, interval="100 milliseconds").start(feed)
    query.processAllAvailable()
    pq.write_table(
        pq.read_table(feed.path).drop_columns("is_cancelled"), f"{feed.path}/_arriving"
    )
    Path(feed.path, "_arriving").rename(Path(feed.path, "lacking.parquet"))
    with pytest.raises(
        Exception, match="lacking.parquet lacks required columns: is_cancelled"
    ):
        query.awaitTermination(60)
    with pytest.raises(MissingColumnsError):
        StockBalances(spark, target).start(feed)


def test_stream_supports_same_cancellation_flags_as_batch_load(spark, deliver, target):
    entries = [
        ledger_entry("E1", is_cancelled="0", qty_after_transaction=5),
        ledger_entry("E2", is_cancelled="1"),
    ]
    job = StockBalances(spark, target, cancelled_marks=("Yes", "1"))
    job.start(deliver("stock_ledger_entry", entries)).awaitTermination()
    assert values(job.read(), "entry_count", "current_qty") == [(1, 5)]
