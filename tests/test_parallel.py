import time

import pytest

from tallyloom.errors import StepFailedError
from tallyloom.parallel import for_each_table, once_per_table


def test_results_preserve_input_order(spark):
    assert list(for_each_table(spark, "cab", str.upper).items()) == [
        ("c", "C"),
        ("a", "A"),
        ("b", "B"),
    ]


def test_remaining_tables_are_skipped_after_failure(spark):
    started_tables = []

    def process_table(name):
        started_tables.append(name)
        if name == "second":
            raise OSError("disk full")

    with pytest.raises(StepFailedError, match="second failed: disk full"):
        for_each_table(spark, ["first", "second", "third"], process_table, at_once=1)
    assert started_tables == ["first", "second"]


def test_shared_table_is_built_once_across_threads(spark):
    built_tables = []

    @once_per_table
    def build_dimension(name):
        time.sleep(0.1)
        built_tables.append(name)
        return len(built_tables)

    assert for_each_table(spark, "abc", lambda _: build_dimension("item")) == {
        "a": 1,
        "b": 1,
        "c": 1,
    }


def test_worker_threads_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("cost.centre", "finance")
    try:
        assert for_each_table(
            spark, ["a"], lambda _: sc.getLocalProperty("cost.centre")
        ) == {"a": "finance"}
    finally:
        sc.setLocalProperty("cost.centre", None)
