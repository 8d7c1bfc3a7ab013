"""Intermediate tables in shared storage, which truncate lineage and survive executor loss."""

from __future__ import annotations

from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.frames import get_shuffle_partitions
from tallyloom.session import unless_set
from tallyloom.sources.scratch import create_session_folder

# Once a table is written, its upstream shuffle files only waste disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 2**25,
}


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    The result is valid as long as ``folder`` exists, by default until the application ends.
    """
    spark = df.sparkSession
    path = f"{folder or create_session_folder(spark)}/{uuid4().hex}"
    with unless_set(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class BucketedTable:
    """An intermediate table bucketed by ``key``, so joins and aggregations on that key do not shuffle it.

    Bucketing metadata requires the catalog, so the table is registered there until the ``with`` block exits.
    DataFrames read before then stay valid as long as ``folder`` exists, by default until the application ends.
    """

    def __init__(
        self, spark: SparkSession, key: str, folder: str | None = None
    ) -> None:
        self._spark = spark
        self._key = key
        self._name = f"working_{uuid4().hex}"
        self._path = f"{folder or create_session_folder(spark)}/{self._name}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")

    def append(self, df: DataFrame) -> None:
        """Append ``df``. Each task writes one file per bucket it has rows for, so partitions should span few buckets."""
        writer = (
            df.write.format("parquet")
            .mode("append")
            .options(path=self._path, **_PARQUET_OPTIONS)
        )
        with unless_set(self._spark, _SHUFFLE_CLEANUP_CONF):
            writer.bucketBy(get_shuffle_partitions(df), self._key).saveAsTable(
                self._name
            )

    def read(self) -> DataFrame:
        """Return the rows appended so far."""
        return self._spark.table(self._name)
