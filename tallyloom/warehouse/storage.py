"""The folder layout of a stored warehouse, and the entry points that reports use to open it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from tallyloom.errors import IncompleteTableError
from tallyloom.functions.dates import Period
from tallyloom.sources import files
from tallyloom.sources.export import ExportSource
from tallyloom.sources.folder import TableFolder
from tallyloom.warehouse.derived import DerivedMart
from tallyloom.warehouse.mart import Mart, StoredMart
from tallyloom.warehouse.rules import CANCELLED_VALUES, staging_rules
from tallyloom.warehouse.staging import ExportStaging, Staging, StoredStaging

# As-of date for an export when the caller does not provide one. The model never reads
# the system clock, so results are deterministic.
DEFAULT_AS_OF = date(2026, 3, 14)

LAYERS = ("raw", "staging", "mart", "validation")


@dataclass(frozen=True)
class BuildMetadata:
    """Metadata for the most recently started build in a mart folder."""

    id: str
    as_of: date
    calendar: Period

    @property
    def basis(self) -> str:
        """The build parameters a table depends on besides staging, which must match across tables."""
        return f"as of {self.as_of} in {self.calendar}"

    @classmethod
    def read(cls, mart_folder: TableFolder) -> BuildMetadata | None:
        """Read the folder's build metadata, or return None if no build has been started there."""
        record = files.read_json_record(
            mart_folder.spark, mart_folder.location("_build.json")
        )
        if not record:
            return None
        return cls(
            record["id"],
            date.fromisoformat(record["as_of"]),
            Period.parse(record["calendar"]),
        )

    def write(self, mart_folder: TableFolder) -> None:
        """Record this build as the folder's current build."""
        record = {
            "id": self.id,
            "as_of": str(self.as_of),
            "calendar": str(self.calendar),
        }
        files.write_json_record(
            mart_folder.spark, mart_folder.location("_build.json"), record
        )


class WarehouseFolders:
    """The folders for each warehouse layer under a common root path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._layers = {
            layer: TableFolder(spark, f"{root.rstrip('/')}/{layer}") for layer in LAYERS
        }
        self.raw, self.staging, self.mart, self.validation = self._layers.values()

    def register(self, prefix: str = "") -> None:
        """Register each non-empty layer as a Spark catalog database, for SQL such as ``SELECT * FROM mart.dim_item``."""
        for layer, folder in self._layers.items():
            if folder.names():
                folder.register(prefix + layer)

    def open(self) -> StoredMart:
        """Open the stored mart, backed by the stored staging and raw layers."""
        build = BuildMetadata.read(self.mart)
        if build is None:
            raise IncompleteTableError(f"no mart has been built in {self.mart.path}")
        return StoredMart(
            self.mart,
            StoredStaging(self.raw, self.staging),
            build.as_of,
            build.calendar,
        )


def open_mart(
    spark: SparkSession,
    path: str,
    as_of: date | None = None,
    cancelled_values: Sequence[str] = CANCELLED_VALUES,
) -> Mart:
    """Open a stored warehouse, or derive the mart directly from an export.

    A stored mart reflects the as-of date it was built for. For any other ``as_of``, it is recomputed from
    staging. ``cancelled_values`` applies only to exports; a stored warehouse was filtered at load time.
    """
    folders = WarehouseFolders(spark, path)
    if BuildMetadata.read(folders.mart) is None:
        return DerivedMart(
            ExportStaging(ExportSource(spark, path), staging_rules(cancelled_values)),
            as_of or DEFAULT_AS_OF,
        )
    stored_mart = folders.open()
    return (
        stored_mart
        if as_of in (None, stored_mart.as_of)
        else DerivedMart(stored_mart.staging, as_of, stored_mart.calendar)
    )


def open_staging(spark: SparkSession, path: str) -> Staging:
    """Open the staging layer of a stored warehouse or an export."""
    return open_mart(spark, path).staging
