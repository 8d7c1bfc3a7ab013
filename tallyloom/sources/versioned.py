"""Versioned Parquet tables that stay readable during incremental writes.

Each version is a new Parquet directory that becomes visible only once it is committed. Nothing is
rewritten in place, so a failed run leaves the previous state intact, and a replayed version is skipped.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.errors import IncompleteTableError
from tallyloom.operators.joins import lookup_join, union_all
from tallyloom.operators.ranking import last_per_key
from tallyloom.sources.folder import TableFolder
from tallyloom.sources.key_ranges import read_pruned_by_keys

_COMPACTION_RATIO = 0.2


class VersionedTable(ABC):
    """A table stored as a sequence of numbered versions, of which only the latest can be uncommitted.

    Each version writes only its own rows, as a delta layer on top of the earlier ones. Beyond ``max_changes``
    layers, the newest are compacted, along with each older layer once they total a fifth of its row count.
    This bounds the number of layers and keeps write amplification logarithmic.

    If ``sorted_by`` is set, every layer is sorted by that column into files of at most ``file_rows`` rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_changes: int = 16,
        sorted_by: str | None = None,
        file_rows: int = 250_000,
    ) -> None:
        self._folder = TableFolder(spark, path)
        self._max_changes = max_changes
        self._sorted_by = sorted_by
        self._file_rows = file_rows if sorted_by else None

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        versions = [int(name) for name in self._folder.names() if name.isdigit()]
        while versions and not self.has_version(versions[-1]):
            versions.pop()
        return versions

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return self._folder.is_complete(_directory(version))

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return bool(self.versions())

    def read(self) -> DataFrame:
        """Read the table as of its latest version."""
        return self._combine([self._folder.read(layer) for layer in self.layers()])

    def read_version(self, version: int) -> DataFrame:
        """Read only the rows written by ``version``."""
        return self._folder.read(_directory(version))

    def matching(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows whose ``sorted_by`` key appears in ``df``, pruning files that cannot contain a match."""
        keys_df = df.select(self._sorted_by)
        pruned_df = self._combine(
            read_pruned_by_keys(self._folder, self.layers(version), keys_df)
        )
        return lookup_join(
            pruned_df, keys_df.distinct(), self._sorted_by, "left_semi"
        ).select(*pruned_df.columns)

    def layers(self, version: int | None = None) -> list[str]:
        """Return the table's layer directories as of ``version`` (default: latest), oldest first."""
        version = max(self.versions(), default=0) if version is None else version
        manifest = self._folder.manifest(_directory(version))
        if not manifest:
            raise IncompleteTableError(
                f"{self._folder.path} has no complete version {version}"
            )
        return manifest["layers"]

    def superseded(self) -> list[str]:
        """Return the paths not needed by readers or a replay of the latest version, for retention cleanup."""
        live_layers = {
            layer for version in self.versions()[-2:] for layer in self.layers(version)
        }
        older_dirs = (
            name for name in self._folder.names() if name < max(live_layers, default="")
        )
        return [
            self._folder.location(name)
            for name in older_dirs
            if name not in live_layers
        ]

    @abstractmethod
    def _combine(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge layers, ordered oldest first, into a single DataFrame."""

    def _add(self, df: DataFrame, version: int | None) -> None:
        """Write a layer as ``version`` (default: next), unless that version is already committed."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        if not self.has_version(version):
            # The preceding version is almost always the latest, so check it first to avoid listing all versions.
            prev_version = (
                version - 1
                if self.has_version(version - 1)
                else max(self.versions(), default=None)
            )
            base_layers = (
                [] if prev_version is None else self._merged(self.layers(prev_version))
            )
            self._write(
                _directory(version), df, {"layers": [*base_layers, _directory(version)]}
            )

    def _merged(self, layers: list[str]) -> list[str]:
        """Compact the newest layers if there are more than ``max_changes``, and return the resulting layers."""
        if len(layers) <= self._max_changes:
            return layers
        row_counts, start_idx = [
            self._folder.row_count(layer) for layer in layers
        ], len(layers) - 2
        while (
            start_idx
            and sum(row_counts[start_idx:])
            >= _COMPACTION_RATIO * row_counts[start_idx - 1]
        ):
            start_idx -= 1
        compacted_layer = f"{layers[-1]}-merged"
        self._write(
            compacted_layer,
            self._combine([self._folder.read(layer) for layer in layers[start_idx:]]),
            {},
        )
        return [*layers[:start_idx], compacted_layer]

    def _write(
        self, name: str, df: DataFrame, properties: dict[str, list[str]]
    ) -> None:
        # Use the row hash as a secondary sort key to spread a hot key across tasks.
        df = (
            df.orderBy(self._sorted_by, F.xxhash64(*df.columns))
            if self._sorted_by
            else df
        )
        self._folder.replace(name, df, properties=properties, file_rows=self._file_rows)


class AppendTable(VersionedTable):
    """An append-only versioned table."""

    def append(self, df: DataFrame, version: int) -> None:
        """Append rows as ``version``, unless that version is already committed."""
        self._add(df, version)

    def _combine(self, layers: Sequence[DataFrame]) -> DataFrame:
        return union_all(layers)


class UpsertTable(VersionedTable):
    """A versioned table with one row per non-null key, where each version updates or inserts rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        **layout_options: int | str,
    ) -> None:
        super().__init__(spark, path, **layout_options)
        self._keys = list(keys)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert one row per key as ``version`` (default: next), unless that version is already committed."""
        self._add(df, version)

    def _combine(self, layers: Sequence[DataFrame]) -> DataFrame:
        base_df, *deltas = layers
        if not deltas:
            return base_df
        updates_df = union_all(
            df.withColumn("_layer", F.lit(layer_idx))
            for layer_idx, df in enumerate(deltas)
        )
        latest_df = (
            last_per_key(updates_df, self._keys, ["_layer"])
            if len(deltas) > 1
            else updates_df
        )
        return union_all(
            [base_df.join(latest_df, self._keys, "left_anti"), latest_df]
        ).select(*base_df.columns)


def _directory(version: int) -> str:
    return f"{version:010d}"
