"""Prune the files of sorted tables by min/max key range, so that small lookups read only a few files."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyloom.sources import files
from tallyloom.sources.folder import TableFolder


def read_pruned_by_keys(
    folder: TableFolder, tables: Sequence[str], keys: DataFrame
) -> list[DataFrame]:
    """For each table, read only the files whose key range contains at least one of ``keys``.

    ``keys`` has a single string or integer column, which is the tables' sort key. The tables must be immutable.
    """
    [key_field] = keys.schema
    key_ranges = [
        _get_file_key_ranges(folder, table, key_field.name) for table in tables
    ]

    def count_bounds_before(bounds: list, inclusive: bool) -> Column:
        """Count the bounds that precede the key using binary search. ``bounds`` must be sorted ascending."""
        bounds_array = F.from_json(
            F.lit(json.dumps(bounds)), ArrayType(key_field.dataType)
        )
        key = F.col(key_field.name)
        steps = F.lit(
            [2**power for power in reversed(range(len(bounds).bit_length() + 1))]
        )

        def advance(count: Column, step: Column) -> Column:
            bound = F.get(bounds_array, count + step - 1)
            return F.when(
                bound <= key if inclusive else bound < key, count + step
            ).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    spans = (
        F.array(
            count_bounds_before(stats["highs"], False),
            count_bounds_before(stats["lows"], True),
        )
        for stats in key_ranges
    )
    selected_files: list[set[str]] = [set() for _ in tables]
    # Safe to collect: a table has at most two distinct spans per file, regardless of the number of keys.
    for table_idx, (start, end) in (
        keys.dropna().select(F.posexplode(F.array(*spans))).distinct().collect()
    ):
        selected_files[table_idx].update(key_ranges[table_idx]["files"][start:end])
    return [
        _read_files(folder, table, file_names)
        for table, file_names in zip(tables, selected_files, strict=True)
    ]


def _get_file_key_ranges(folder: TableFolder, table: str, key: str) -> dict[str, list]:
    """Return ``files`` in key order with their ``lows`` and ``highs``, computed once and cached with the table."""
    cache_path = f"{folder.directory(table)}/_key_ranges.json"
    key_ranges = files.read_json_record(folder.spark, cache_path)
    if not key_ranges:
        keys = (
            folder.read(table)
            .select(key, F.col("_metadata.file_name").alias("files"))
            .dropna()
        )
        file_stats = (
            keys.groupBy("files")
            .agg(F.min(key).alias("lows"), F.max(key).alias("highs"))
            .collect()
        )
        file_stats.sort(key=lambda row: (row.lows, row.highs))
        key_ranges = {
            column: [row[column] for row in file_stats]
            for column in ("files", "lows", "highs")
        }
        files.write_json_record(folder.spark, cache_path, key_ranges)
    return key_ranges


def _read_files(folder: TableFolder, table: str, file_names: set[str]) -> DataFrame:
    directory = folder.directory(table)
    return folder.spark.read.schema(folder.schema(table)).parquet(
        *(f"{directory}/{file}" for file in sorted(file_names))
    )
