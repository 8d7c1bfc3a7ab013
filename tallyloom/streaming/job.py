"""Base class and file source utilities for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyloom.parallel import for_each_table
from tallyloom.sources import files
from tallyloom.sources.schemas import require_columns


@dataclass(frozen=True)
class FileFeed:
    """A landing directory for Parquet files. ``files_per_batch`` splits a backlog across micro-batches."""

    path: str
    files_per_batch: int = 1000


class FeedReader:
    """A reader that exposes a feed as a ``stream`` with a declared schema and validates its required columns.

    Spark reads columns missing from a file as null, and the job's filters would silently drop those rows.
    Every file's footer is therefore validated: existing files on construction, and later ones by ``check``.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: FileFeed,
        schema: StructType,
        columns: Sequence[str],
    ) -> None:
        self._spark = spark
        self._path = feed.path
        self._schema = schema
        self._columns = columns
        self._checked: set[str] = set()
        self.check()
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", feed.files_per_batch
        )
        self.stream = reader.parquet(feed.path)

    def check(self) -> None:
        """Raise ``MissingColumnsError`` if a file added since the last check is missing a required column."""
        input_files = set(
            files.get_input_files(
                self._spark.read.schema(self._schema).parquet(self._path)
            )
        )
        new_files = sorted(input_files - self._checked)
        for file, columns in for_each_table(
            self._spark, new_files, partial(files.parquet_columns, self._spark)
        ).items():
            require_columns(file, columns, self._columns)
        self._checked = input_files


class StreamingJob:
    """Base class for jobs that store their tables and checkpoint under ``path``, which must be shared storage.

    Writes are versioned by batch ID, so they are idempotent when Spark replays a batch after a restart.
    With a trigger ``interval`` such as ``"1 minute"``, the job runs until it is stopped; without one, it
    processes all available data and terminates.
    """

    def __init__(
        self, spark: SparkSession, path: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        *readers: FeedReader,
        mode: str = "append",
    ) -> StreamingQuery:
        def validate_and_write(batch_df: DataFrame, batch_id: int) -> None:
            for reader in readers:
                reader.check()
            write_batch(batch_df, batch_id)

        writer = (
            df.writeStream.foreachBatch(validate_and_write)
            .outputMode(mode)
            .trigger(**self._trigger)
        )
        return writer.option("checkpointLocation", f"{self.path}/_checkpoint").start()
