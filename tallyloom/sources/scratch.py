"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import WarehouseError
from tallyloom.sources.files import get_hadoop_fs_and_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise WarehouseError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return a job's output folder: ``target`` if given, otherwise a new scratch path."""
    return target or new_scratch_path(spark, "output")


def create_session_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate tables that is deleted when the application exits."""
    path = new_scratch_path(spark, "working")
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a folder for intermediate tables that is deleted when the context exits."""
    path = new_scratch_path(spark, "working")
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back, so that later scans can prune columns.

    The data is kept until ``folder`` is deleted, by default when the application exits.
    """
    spark = df.sparkSession
    path = f"{folder or create_session_folder(spark)}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of an iterative job with a reliable checkpoint in scratch storage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(df.sparkSession))
    return df.checkpoint()


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    """Return a temporary directory that is reused for the lifetime of the process."""
    return TemporaryDirectory(prefix="tallyloom-", ignore_cleanup_errors=True)
