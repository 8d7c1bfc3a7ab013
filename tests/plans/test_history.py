from tallyloom.plans.history import CustomerHistory
from tallyloom.plans.queries import (
    customer_history_scd2,
    invoice_changes_as_of_customer,
)
from tallyloom.sources.export import CHANGE_LOG, ExportSource
from tests.support.compare import assert_same_rows
from tests.support.exports import customer, customer_change, invoice_change
from tests.support.spark import collect_by_key, values

CUSTOMER_MASTER = [customer(modified="2026-03-01", territory="North")]


def spans(history_df):
    return sorted(
        values(
            history_df.selectExpr(
                "day(effective_date)", "day(end_date)", "territory", "is_current"
            )
        )
    )


def test_delete_closes_period_and_reinsert_with_same_values_opens_new_one(
    spark, export
):
    changes = [
        customer_change(1, "2026-03-05", territory="North"),
        customer_change(2, "2026-03-10", op="delete"),
        customer_change(3, "2026-03-12", op="delete"),
        customer_change(4, "2026-03-20", territory="North"),
    ]
    history_df = customer_history_scd2(
        spark, export(customer_master=CUSTOMER_MASTER, change_log=changes)
    )
    assert spans(history_df) == [(1, 10, "North", False), (20, None, "North", True)]


def test_late_arriving_change_turns_noop_change_into_new_period(spark, export, target):
    noop = customer_change(1, "2026-03-20", territory="North")
    late = customer_change(2, "2026-03-10", territory="West")
    initial_df = customer_history_scd2(
        spark, export(customer_master=CUSTOMER_MASTER, change_log=[noop]), target
    )
    assert spans(initial_df) == [(1, None, "North", True)]
    updated_df = customer_history_scd2(
        spark, export(customer_master=CUSTOMER_MASTER, change_log=[late]), target
    )
    assert spans(updated_df) == [
        (1, 10, "North", False),
        (10, 20, "West", False),
        (20, None, "North", True),
    ]


def test_batched_merge_matches_single_merge_and_rerun_is_noop(
    spark, messy_export, target
):
    source = ExportSource(spark, messy_export)
    history = CustomerHistory(spark, target)
    changes_df = source.file(CHANGE_LOG)
    history.initialise(source.read("customer"))
    for batch_filter in (
        "change_id >= 500",
        "change_id < 200",
        "change_id BETWEEN 150 AND 550",
    ):
        history.merge(changes_df.filter(batch_filter))
    assert_same_rows(history.periods(), customer_history_scd2(spark, messy_export))
    history.merge(changes_df)
    assert history.versions.versions() == [0, 1, 2, 3]


def test_invoice_change_joins_customer_as_of_change_time(spark, export):
    change_dates = {1: "2026-02-28", 2: "2026-03-09", 3: "2026-03-10", 4: "2026-03-21"}
    changes = [
        invoice_change(change_id, day, customer="C1")
        for change_id, day in change_dates.items()
    ]
    changes += [
        customer_change(5, "2026-03-10", territory="West"),
        customer_change(6, "2026-03-20", op="delete"),
    ]
    result_df = invoice_changes_as_of_customer(
        spark, export(customer_master=CUSTOMER_MASTER, change_log=changes)
    )
    expected = {
        1: (False, None),
        2: (True, "North"),
        3: (True, "West"),
        4: (False, None),
    }
    assert (
        collect_by_key(result_df, "change_id", "customer_found", "territory")
        == expected
    )
