"""Submit Spark jobs for independent tables concurrently, so small tables do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Event, Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tallyloom.errors import StepFailedError, named_step

Result = TypeVar("Result")

MAX_CONCURRENT_TABLES = 8


def for_each_table(
    spark: SparkSession,
    table_names: Iterable[str],
    work: Callable[[str], Result],
    at_once: int = MAX_CONCURRENT_TABLES,
) -> dict[str, Result]:
    """Run ``work`` for each table concurrently, submitting in order, and return the results by table name.

    After a failure no further tables are started, and the error identifies the table that failed.
    """
    failed = Event()

    def process_table(name: str) -> Result | None:
        if failed.is_set():
            return None
        try:
            with named_step(name):
                return work(name)
        except StepFailedError:
            failed.set()
            raise

    with ThreadPoolExecutor(at_once) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(process_table), name)
            for name in table_names
        }
    return {name: future.result() for name, future in futures.items()}


def once_per_table(work: Callable[[str], Result]) -> Callable[[str], Result]:
    """Cache the result of ``work`` per table. Concurrent calls for the same table block until it is ready."""
    cached_work = cache(work)
    locks: dict[str, Lock] = {}

    def get_result(name: str) -> Result:
        with locks.setdefault(name, Lock()):
            return cached_work(name)

    return get_result
