"""Shared helpers for the operators' input and output DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Limit Arrow batches to 1 MB in the Spark session of ``rows``, unless a limit is already configured.

    A kernel needs up to 50 bytes of memory per byte of text, which adds up to gigabytes with Spark's default.
    """
    if rows.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        rows.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, "1m")
    return rows


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured in the Spark session of ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace invalid UTF-8 with U+FFFD and null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def row_key(text_hash: ColumnOrName) -> Column:
    """Build a composite key from ``doc_id`` and the text's ``xxhash64``, since ids may be null or duplicated."""
    return F.concat_ws(":", "doc_id", text_hash).alias("key")


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Return each document as a ``key`` and a ``row`` struct, avoiding name collisions with intermediate columns."""
    return docs.select(row_key(F.xxhash64("text")), F.struct("*").alias("row"))


def unwrap_rows(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``new_columns``, replacing any columns with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns | {name: column.alias(name) for name, column in new_columns.items()}
        ).values()
    )
