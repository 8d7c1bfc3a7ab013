"""Simulate repeated executor loss in a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from pyspark.sql import SparkSession


@contextmanager
def losing_executors(
    spark: SparkSession, times: int = 8, every_seconds: float = 0.3
) -> Iterator[None]:
    """Periodically unregister all shuffle output to trigger fetch failures and stage retries."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                tracker.removeOutputsOnExecutor(executor_id)

    fault_injector = Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
