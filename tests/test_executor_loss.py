import pytest

from tallyloom.catalog import get_all_queries
from tallyloom.definitions import sql_definition
from tests.support.chaos import losing_executors
from tests.support.compare import assert_same_table, run_sql


@pytest.mark.parametrize(
    "name",
    [
        "build_fact_sales_order_line",
        "customer_history_scd2",
        "customer_margin",
        "batch_recall_groups",
    ],
)
def test_multi_pass_jobs_are_correct_after_stage_retries(spark, large_export, name):
    query = get_all_queries()[name]
    with losing_executors(spark):
        result = query(spark, large_export).toArrow()
    assert_same_table(result, run_sql(sql_definition(query), large_export))
