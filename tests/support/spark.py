"""Helpers for creating local Spark sessions and inspecting DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import build_session


def create_local_session(base_dir: Path) -> SparkSession:
    """Start a local Spark session that stores its files under ``base_dir``."""
    conf = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.ui.showConsoleProgress": "false",
        # These three settings cut per-job overhead by a third; the tests run thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[8]", conf)
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


def create_session_with_conf(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    """Create a session with SQL config overrides, leaving the shared session unchanged."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect rows in order as tuples, or as scalars for a single column."""
    rows = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict[Any, Any]:
    """Collect the given columns into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.select(key, *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def inject_read_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails the job with a "power cut" error when any row is read."""
    return df.filter(
        "raise_error(concat('power cut in task ', spark_partition_id())) IS NULL"
    )


def count_scanned_rows(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run ``action`` and return the number of input records its jobs read."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run ``action`` and return the number of shuffle records its jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], Any]) -> list[Any]:
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``. After a ``collect``, this is the final adaptive (AQE) plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()
