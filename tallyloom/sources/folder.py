"""A folder of versioned Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tallyloom.errors import IncompleteTableError, WarehouseError
from tallyloom.functions.columns import quoted
from tallyloom.operators.sizes import TableSize
from tallyloom.sources import files

log = logging.getLogger(__name__)

# Size each Bloom filter adaptively, based on the values in its file.
_WRITE_OPTIONS = {"parquet.bloom.filter.adaptive.enabled": True}
_MANIFEST = "_manifest.json"


class TableFolder:
    """Stores each table in its own directory, with a new numbered version (``edition``) per full write.

    A version is committed by its manifest, which is written last and holds the schema. A table therefore
    stays readable while it is replaced, and a failed write leaves it unchanged. Old versions are not
    deleted, since they may have active readers: ``superseded`` lists them for a retention policy.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def location(self, name: str) -> str:
        """Return the root path of a table's versions, or the path of any other entry in the folder."""
        return f"{self.path}/{name}"

    def directory(self, name: str) -> str:
        """Return the data directory of a table's latest committed version."""
        return self._directory(name, self._layout(name)["edition"])

    def names(self) -> list[str]:
        """Return the sorted table names, including tables with no committed version."""
        return [
            name
            for name in files.list_directory(self.spark, self.path)
            if not name.startswith(("_", "."))
        ]

    def manifest(self, name: str) -> dict[str, Any]:
        """Return the layout, row count and properties of the latest committed version, or an empty dict."""
        paths = (
            f"{self._directory(name, version)}/{_MANIFEST}"
            for version in reversed(self._editions(name))
        )
        return next(
            filter(None, (files.read_json_record(self.spark, path) for path in paths)),
            {},
        )

    def is_complete(self, name: str) -> bool:
        """Return whether a table has a committed version."""
        return bool(self.manifest(name))

    def superseded(self) -> list[str]:
        """Return the directories of versions older than each table's latest committed version."""
        latest = {name: self.manifest(name).get("edition", 0) for name in self.names()}
        return [
            self._directory(name, version)
            for name in latest
            for version in self._editions(name)
            if version < latest[name]
        ]

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        manifest = self._layout(name)
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(self._directory(name, manifest["edition"]))

    def read_all(self) -> dict[str, DataFrame]:
        """Read all committed tables, keyed by name. Raise ``IncompleteTableError`` if there are none."""
        tables = {
            name: self.read(name) for name in self.names() if self.is_complete(name)
        }
        if not tables:
            raise IncompleteTableError(f"{self.path} holds no complete table")
        return tables

    def schema(self, name: str) -> StructType:
        """Return the schema of a committed table."""
        return StructType.fromJson(self._layout(name)["schema"])

    def row_count(self, name: str) -> int:
        """Return the row count recorded at the table's last full write."""
        return self._layout(name)["row_count"]

    def size(self, name: str) -> TableSize:
        """Return the row count and any text column lengths recorded at the table's last full write."""
        manifest = self._layout(name)
        return TableSize(manifest["row_count"], manifest.get("text_bytes", {}))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
        lookup_by: Sequence[str] = (),
        measure_text: bool = False,
        file_rows: int | None = None,
    ) -> int:
        """Replace a table's rows and schema, and return the row count observed during the write.

        The ``lookup_by`` columns get Bloom filters, so that point lookups skip most of the table.
        ``measure_text`` records the lengths of the text columns, and ``file_rows`` limits the rows per file.
        """
        version = max(self._editions(name), default=0) + 1
        if version == 1 and files.list_directory(self.spark, self.location(name)):
            raise WarehouseError(
                f"{self.location(name)} holds files that are not a warehouse table"
            )
        directory = self._directory(name, version)
        options = {
            f"parquet.bloom.filter.enabled#{column}": True for column in lookup_by
        }
        options |= {"maxRecordsPerFile": file_rows} if file_rows else {}
        observation = Observation()
        self._write(
            directory,
            rows.observe(observation, *TableSize.metrics(rows, measure_text)),
            partition_by,
            options,
        )
        size = TableSize.observed(observation)
        layout = {
            "edition": version,
            "schema": rows.schema.jsonValue(),
            "partition_by": list(partition_by),
        }
        files.write_json_record(
            self.spark,
            f"{directory}/{_MANIFEST}",
            {**(properties or {}), **layout, **size._asdict()},
        )
        log.info("wrote %d rows to %s", size.row_count, directory)
        return size.row_count

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``rows``, updating the latest committed version in place."""
        writer = rows.select(*self.schema(name).names).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.directory(name), "overwrite", list(partition_by))

    def empty_partitions(
        self, name: str, column: str, values: Collection[date | int]
    ) -> None:
        """Truncate the given partitions of a table partitioned by ``column``."""
        empty_df = self.read(name).drop(column).limit(0)
        for value in values:
            empty_df.write.parquet(
                f"{self.directory(name)}/{column}={value}", "overwrite"
            )

    def register(self, database: str) -> None:
        """Register every committed table in the Spark catalog as an external table in ``database``.

        Entries from an earlier load are replaced. An existing managed table raises an error instead,
        because dropping it would delete its files.
        """
        catalog = self.spark.catalog
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        for name, df in self.read_all().items():
            table = f"{quoted(database)}.{quoted(name)}"
            partition_by = self._layout(name)["partition_by"]
            if (
                catalog.tableExists(table)
                and catalog.getTable(table).tableType == "EXTERNAL"
            ):
                self.spark.sql(f"DROP TABLE {table}")
            partition_ddl = (
                f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            )
            sql_args = {
                "location": files.qualify_path(self.spark, self.directory(name))
            }
            schema_ddl = df.schema.toDDL()
            self.spark.sql(
                f"CREATE TABLE {table} ({schema_ddl}) USING parquet {partition_ddl} LOCATION :location",
                sql_args,
            )
            if partition_by:
                catalog.recoverPartitions(table)

    def _write(
        self,
        directory: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        options: Mapping[str, Any],
    ) -> None:
        rows.write.options(**_WRITE_OPTIONS, **options).parquet(
            directory, partitionBy=list(partition_by)
        )

    def _layout(self, name: str) -> dict[str, Any]:
        manifest = self.manifest(name)
        if not manifest:
            raise IncompleteTableError(
                f"{self.location(name)} is missing or half-written"
            )
        return manifest

    def _editions(self, name: str) -> list[int]:
        return sorted(
            map(
                int,
                filter(
                    str.isdecimal, files.list_directory(self.spark, self.location(name))
                ),
            )
        )

    def _directory(self, name: str, version: int) -> str:
        return f"{self.location(name)}/{version}"
