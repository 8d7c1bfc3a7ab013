"""Spark session setup and the default configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE choose join strategies and split skewed partitions based on runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when the build side fits in a task, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Hierarchy and graph jobs checkpoint every iteration, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load runs a few hundred stages, but the codegen cache holds only 100 entries by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyloom").config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
