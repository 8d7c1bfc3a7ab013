"""Check physical plans for scalability problems that running on small data would not reveal."""

import inspect
import re

import pytest

from tallyloom.catalog import get_all_queries
from tests.support.spark import get_physical_plan, create_session_with_conf

REPORTS = {
    name: query
    for name, query in get_all_queries().items()
    if "path" in inspect.signature(query).parameters
}

# These use unpartitioned windows over bounded inputs: a top ten, one row per month or one row per slice.
SMALL_GLOBAL_WINDOWS = {
    "top_customers",
    "top_items",
    "monthly_revenue_trend",
    "customer_growth",
    "item_abc_classes",
}

# These broadcast a split window's summary, which has a fixed maximum size.
SPLIT_WINDOWS = {
    "customer_margin",
    "ledger_balance_audit",
    "work_order_material_cover",
    "item_abc_classes",
}


@pytest.fixture(scope="module")
def plan(spark):
    """Return a function that gets a report's physical plan with automatic broadcast joins disabled."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "100000",
    }
    session = create_session_with_conf(spark, conf)
    return lambda name, path: get_physical_plan(REPORTS[name](session, path))


def get_scanned_columns(plan_text):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan_text)
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_plan_avoids_unscalable_operations(plan, sample_export, name):
    plan_text = plan(name, sample_export)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas|Arrow|collect_list|collect_set",
        plan_text,
    )
    assert "BroadcastExchange" not in plan_text or name in SPLIT_WINDOWS
    assert (
        not re.search(r"windowspecdefinition\(\S+ (ASC|DESC)", plan_text)
        or name in SMALL_GLOBAL_WINDOWS
    )
    assert not {"serial_no", "stock_queue", "description"}.intersection(
        set().union(*get_scanned_columns(plan_text))
    )


def test_ranking_prunes_unused_columns(plan, sample_export):
    assert get_scanned_columns(plan("top_customers", sample_export)) == [
        {"parent", "base_net_amount"},
        {"name", "docstatus", "customer", "is_return"},
        {"name", "customer_name", "customer_group", "disabled", "is_internal_customer"},
    ]


def test_nested_arrays_are_read_with_schema_pruning_and_no_join(plan, sample_export):
    plan_text = plan("work_order_completion", sample_export)
    assert "Join" not in plan_text
    assert {"job_cards", "materials", "workstation"} & get_scanned_columns(plan_text)[
        0
    ] == {"job_cards"}


@pytest.mark.parametrize("data", ["sample_export", "messy_warehouse"])
def test_lookup_uses_predicate_pushdown_without_shuffle(request, plan, data):
    plan_text = plan("stock_lookup", request.getfixturevalue(data))
    assert re.search(r"PushedFilters: .*EqualTo\(item_code,PKG-POLYBAG\)", plan_text)
    assert "Exchange" not in plan_text


def test_period_filter_prunes_year_partitions(plan, messy_warehouse):
    plan_text = plan("customer_month_matrix", messy_warehouse)
    assert re.search(
        r"PartitionFilters: \[.*posting_year#\d+ >= 2025.*posting_year#\d+ <= 2025",
        plan_text,
    )


def test_load_validation_computes_each_count_once(plan, sample_export):
    assert (
        len(get_scanned_columns(plan("validate_warehouse_load", sample_export))) <= 12
    )


def test_unique_key_check_computes_row_numbers_once_per_table(plan, sample_export):
    row_number_windows = re.findall(
        r"row_number\(\) windowspecdefinition", plan("check_unique_keys", sample_export)
    )
    assert len(row_number_windows) == 8


def test_customer_margin_does_not_rescan_ledger(plan, sample_export):
    assert "stock_ledger_entry" not in plan("customer_margin", sample_export)
