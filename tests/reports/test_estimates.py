"""Tests that approximate queries stay within their error bounds relative to exact results."""

import random
from bisect import bisect_left, bisect_right

import pytest

from tallyloom.definitions import sql_definition
from tallyloom.inventory.queries import approx_busiest_items, approx_movement_quantiles
from tallyloom.inventory.traffic import QUANTILES
from tallyloom.sales.buyers import BUYER_SKETCHES
from tallyloom.sales.queries import approx_distinct_buyers
from tests.support.compare import run_sql
from tests.support.exports import ledger_entry, invoice, line, write_export
from tests.support.spark import collect_by_key


@pytest.fixture(scope="module")
def diverse_export(tmp_path_factory):
    """Write an export with more distinct items, sizes and buyers than the sketches can represent exactly."""
    rng = random.Random(23)
    entries = [
        ledger_entry(
            f"E{n}",
            item_code=str(int(10 ** rng.uniform(0, 6))),
            actual_qty=rng.randrange(1, 10**9) / 1000,
        )
        for n in range(60_000)
    ]
    invoices = [
        invoice(f"V{n}", customer=f"C{rng.randrange(30_000)}") for n in range(40_000)
    ]
    lines = [line(f"L{n}", f"V{n}") for n in range(40_000)]
    folder = tmp_path_factory.mktemp("diverse")
    return write_export(
        folder,
        stock_ledger_entry=entries,
        sales_invoice=invoices,
        sales_invoice_item=lines,
    )


@pytest.fixture(
    params=["large_export", "diverse_export", "messy_export", "empty_export"]
)
def path(request):
    return request.getfixturevalue(request.param)


def run_exact_query(query, name, path):
    return [
        tuple(row.values())
        for row in run_sql(sql_definition(query, name), path).to_pylist()
    ]


def test_busiest_items(spark, path):
    exact_counts = dict(run_exact_query(approx_busiest_items, "entries_per_item", path))
    total_entries = sum(exact_counts.values())
    estimates = collect_by_key(
        approx_busiest_items(spark, path),
        "item_code",
        "approx_entries",
        "total_entries",
    )
    assert {
        code for code, count in exact_counts.items() if count > 0.002 * total_entries
    } <= set(estimates)
    for code, (estimate, reported_total) in estimates.items():
        assert reported_total == total_entries
        assert (
            abs(estimate - exact_counts[code])
            <= 0.001 * total_entries
            <= exact_counts[code]
        )


def test_movement_quantiles(spark, path):
    sizes_by_group = {
        row[:2]: row[2]
        for row in run_exact_query(approx_movement_quantiles, "movement_sizes", path)
    }
    estimates = approx_movement_quantiles(spark, path).collect()
    assert len(estimates) == len(sizes_by_group)
    for row in estimates:
        sizes = sizes_by_group[row.warehouse, row.movement_type]
        assert row.entry_count == len(sizes)
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(sizes, row[name]) + 1
            max_rank = bisect_right(sizes, row[name])
            tolerance = 0.005 * len(sizes) + 1
            assert min_rank <= max_rank, "the estimate is not a size that occurs"
            assert min_rank - tolerance <= quantile * len(sizes) <= max_rank + tolerance


def test_distinct_buyers(spark, path, target):
    exact_counts = {
        row[:2]: row[2:]
        for row in run_exact_query(
            approx_distinct_buyers, "exact_distinct_buyers", path
        )
    }
    result_df = approx_distinct_buyers(spark, path, target)
    assert all(BUYER_SKETCHES in name for name in result_df.inputFiles())
    estimates = result_df.collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        line_count, buyer_count = exact_counts[row.item_group, row.period]
        assert row.line_count == line_count
        assert abs(row.approx_customers - buyer_count) <= max(0.05 * buyer_count, 2)
