"""Every query with a SQL definition must return exactly the same result as that SQL."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyloom.catalog import get_all_queries
from tallyloom.definitions import definition_path, sql_definition
from tests.support.compare import assert_same_table, run_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_all_queries().items()
    if definition_path(query).exists()
}

# A report takes the ``path`` of an export or of a stored warehouse; a load job takes a ``source``.
REPORTS = [
    name
    for name, query in QUERIES_WITH_SQL.items()
    if "path" in inspect.signature(query).parameters
]

CASES = [
    (name, data)
    for data in ("sample_export", "messy_export", "empty_export")
    for name in QUERIES_WITH_SQL
]
CASES += [(name, "messy_warehouse") for name in REPORTS]


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit all selected cases to a thread pool, since a single query underutilizes Spark on tables this small."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    paths = {case["data"]: request.getfixturevalue(case["data"]) for case in cases}

    def run_query(name, data):
        return QUERIES_WITH_SQL[name](spark, paths[data]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_sql_definition(request, results, name, data):
    export_path = request.getfixturevalue(
        "cleaned_messy_export" if data == "messy_warehouse" else data
    )
    assert_same_table(
        results[name, data].result(),
        run_sql(sql_definition(QUERIES_WITH_SQL[name]), export_path),
    )
