"""Read JSON Lines and CSV extracts in which every value is a string."""

from __future__ import annotations

import csv
import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.errors import WarehouseError
from tallyloom.functions.columns import quoted
from tallyloom.operators.joins import union_all
from tallyloom.parallel import for_each_table
from tallyloom.sources import files
from tallyloom.sources.schemas import (
    RAW_SCHEMAS,
    conform_to_raw_schema,
    require_columns,
)

TextFormat = Literal["json", "csv"]

# Quoting follows RFC 4180. An unquoted empty field or \N is null, and "" is the empty string.
_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "escape": '"',
    "nullValue": r"\N",
}


def read_text_extract(
    spark: SparkSession, path: str, table: str, text_format: TextFormat = "json"
) -> DataFrame:
    """Read JSON Lines or CSV files in a single pass, applying the declared raw schema of ``table``.

    Column names come from each file's first line, in any order and with extra columns allowed. If a file
    lacks a required column, ``MissingColumnsError`` is raised before any row is read. A malformed record
    fails the read, as does a JSON record that omits a required field instead of setting it to null.
    Prefer JSON Lines for large extracts: it is splittable, whereas each CSV file is read by a single task.
    """
    paths = files.get_input_files(spark.read.text(path))
    first_lines = for_each_table(
        spark, paths, lambda file: files.read_first_line(spark, file)
    )
    headers = {
        file: _parse_column_names(file, line, text_format)
        for file, line in first_lines.items()
        if line
    }
    required_cols = RAW_SCHEMAS[table].required.names
    for file, columns in headers.items():
        require_columns(file, columns, required_cols)
    if not headers:
        return spark.createDataFrame([], RAW_SCHEMAS[table].declared)
    text_df = (
        _read_json(spark, headers, required_cols)
        if text_format == "json"
        else _read_csv(spark, headers)
    )
    return conform_to_raw_schema(text_df, table)


@dataclass(frozen=True)
class TextExtractSource:
    """Reads each raw table from a directory of text files named after the table."""

    spark: SparkSession
    path: str
    text_format: TextFormat = "json"

    def names(self) -> list[str]:
        """Return the names of the raw tables that have a directory."""
        return [
            name
            for name in files.list_directory(self.spark, self.path)
            if name in RAW_SCHEMAS
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table and apply its declared schema."""
        return read_text_extract(
            self.spark, f"{self.path}/{name}", name, self.text_format
        )


def _parse_column_names(
    file: str, line: str, text_format: TextFormat
) -> tuple[str, ...]:
    if text_format == "csv":
        return tuple(next(csv.reader([line])))
    try:
        return tuple(json.loads(line).keys())
    except (json.JSONDecodeError, AttributeError) as error:
        raise WarehouseError(f"{file} starts with a malformed record") from error


def _read_csv(spark: SparkSession, headers: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """Group files by header and read each group separately, because CSV fields are matched by position."""
    paths_by_schema = defaultdict(list)
    for file, columns in headers.items():
        paths_by_schema[", ".join(f"{quoted(name)} string" for name in columns)].append(
            file
        )
    return union_all(
        spark.read.csv(paths, ddl, mode="FAILFAST", **_CSV_OPTIONS)
        for ddl, paths in paths_by_schema.items()
    )


def _read_json(
    spark: SparkSession,
    headers: Mapping[str, tuple[str, ...]],
    required_cols: Sequence[str],
) -> DataFrame:
    """Read fields as variants to distinguish explicit nulls from missing fields, then cast them to strings."""
    columns = dict.fromkeys(name for header in headers.values() for name in header)
    records = spark.read.json(
        list(headers),
        ", ".join(f"{quoted(name)} variant" for name in columns),
        mode="FAILFAST",
    )

    def cast_to_string(name: str) -> Column:
        field = F.col(quoted(name))
        error_message = F.concat(
            F.lit(f"a record lacks the required column {name} in "),
            F.col("_metadata.file_path"),
        )
        is_missing = field.isNull() & F.lit(name in required_cols)
        return F.when(is_missing, F.raise_error(error_message)).otherwise(
            field.cast("string")
        )

    return records.select(*(cast_to_string(name).alias(name) for name in columns))
