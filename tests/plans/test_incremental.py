from datetime import datetime

import pytest

from tallyloom.cli.commands import superseded
from tallyloom.plans.incremental import IncrementalInvoices
from tallyloom.plans.queries import incremental_invoice_upsert
from tests.support.exports import invoice, invoice_change
from tests.support.spark import collect_by_key, values

EXPECTED = {
    "updated": (22, False),
    "deleted": (10, True),
    "cancelled": (10, True),
    "untouched": (10, False),
    "added": (None, False),
}


@pytest.fixture
def source(export):
    existing_ids = ("updated", "deleted", "cancelled", "untouched")
    return export(
        sales_invoice=[
            invoice(name, modified="2026-03-10", base_net_total=10)
            for name in existing_ids
        ],
        change_log=[
            invoice_change(2, "2026-03-16", "updated", docstatus=1, base_net_total=22),
            invoice_change(2, "2026-03-16", "updated", docstatus=1, base_net_total=22),
            invoice_change(1, "2026-03-16", "updated", docstatus=1, base_net_total=21),
            invoice_change(3, "2026-03-15", "updated", "delete"),
            invoice_change(4, "2026-03-17", "deleted", "delete"),
            invoice_change(
                5, "2026-03-17", "cancelled", docstatus=2, base_net_total=99
            ),
            invoice_change(
                6, "2026-03-10", "untouched", docstatus=1, base_net_total=99
            ),
            invoice_change(7, "2026-03-20", "untouched"),
            invoice_change(8, "2026-03-18", "added", "insert", docstatus=1),
            invoice_change(9, "2026-03-19", "never submitted", "insert", docstatus=0),
        ],
    )


def run(spark, source, target):
    return collect_by_key(
        incremental_invoice_upsert(spark, source, target),
        "invoice_id",
        "net_total",
        "is_deleted",
    )


def test_upserts_latest_change_after_watermark_and_rerun_is_noop(spark, source, target):
    assert run(spark, source, target) == EXPECTED
    assert run(spark, source, target) == EXPECTED
    loader = IncrementalInvoices(spark, target)
    assert loader.invoices.versions() == [0, 1]
    assert values(loader.marks.read(), "mark") == [datetime(2026, 3, 19)]


def test_retry_succeeds_after_failed_watermark_update(
    spark, source, target, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("power cut")

    loader = IncrementalInvoices(spark, target)
    loader.initialise(spark.read.parquet(f"{source}/sales_invoice.parquet"))
    monkeypatch.setattr(loader.marks, "upsert", raise_os_error)
    with pytest.raises(OSError, match="power cut"):
        loader.apply(spark.read.parquet(f"{source}/change_log.parquet"))
    assert values(loader.marks.read(), "mark") == [datetime(2026, 3, 10)]
    assert run(spark, source, target) == EXPECTED
