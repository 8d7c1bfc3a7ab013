"""Build and write the data mart."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import UTC, date, datetime
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.errors import UnknownNameError
from tallyloom.functions.dates import DEFAULT_CALENDAR, Period, timestamp_ntz_literal
from tallyloom.parallel import MAX_CONCURRENT_TABLES, for_each_table
from tallyloom.sources.files import fingerprint_input_files
from tallyloom.sources.folder import TableFolder
from tallyloom.warehouse.derived import DerivedMart
from tallyloom.warehouse.mart import StoredMart
from tallyloom.warehouse.staging import Staging
from tallyloom.warehouse.storage import BuildMetadata
from tallyloom.warehouse.tables import (
    DIM_DATE,
    FACTS,
    LOAD_TIME_COL,
    MART_TABLES,
    YEAR_PARTITION_COL,
)

# Each running fact build holds its own broadcast dimensions, and a few are enough to saturate a cluster.
_MAX_CONCURRENT_FACTS = 3


def build_mart(
    staging: Staging,
    target: TableFolder,
    as_of: date,
    *,
    names: Collection[str] = tuple(MART_TABLES),
    load_time: datetime | None = None,
    calendar: Period = DEFAULT_CALENDAR,
    resume: bool = False,
    at_once: int = MAX_CONCURRENT_TABLES,
) -> StoredMart:
    """Overwrite the named dimensions, then the named facts, with a shared load timestamp (UTC by default).

    Facts look up surrogate keys in the stored dimensions; any that are missing or whose source files have
    changed are built first. To keep the mart consistent, rebuilding a dimension also rebuilds its stored
    facts, since its keys may change, and a different as-of date or calendar rebuilds every stored table.

    With ``resume``, the last build started in ``target`` for the same as-of date is continued, skipping the
    tables it completed. Tables left over from earlier builds do not count as completed.
    """
    unknown = set(names) - set(MART_TABLES)
    if unknown:
        raise UnknownNameError(f"unknown mart tables: {', '.join(sorted(unknown))}")
    load_time = load_time or datetime.now(UTC).replace(tzinfo=None)
    build, previous_build = BuildMetadata(
        uuid4().hex, as_of, calendar
    ), BuildMetadata.read(target)
    if resume and previous_build and previous_build.basis == build.basis:
        build = previous_build
    build.write(target)

    mart = DerivedMart(staging, as_of, calendar, stored_dimensions=target)
    get_fingerprint = cache(
        lambda dimension: fingerprint_input_files(mart.rows(dimension))
    )
    pending = _get_pending_tables(target, names, build, get_fingerprint)

    def build_table(name: str) -> None:
        lineage = (
            {"keys": _get_dimension_versions(target.manifest, name)}
            if name in FACTS
            else {"source": get_fingerprint(name)}
        )
        _store(
            target,
            name,
            mart.table(name),
            {"build": build.id, "basis": build.basis, **lineage},
            load_time,
        )

    # Count the fact rows while the dimensions are being written.
    for_each_table(
        mart.spark,
        pending,
        lambda name: mart.prepare(name) if name in FACTS else build_table(name),
        at_once,
    )
    for_each_table(
        mart.spark,
        [name for name in pending if name in FACTS],
        build_table,
        min(at_once, _MAX_CONCURRENT_FACTS),
    )
    return StoredMart(target, staging, as_of, calendar)


def _get_pending_tables(
    target: TableFolder,
    names: Collection[str],
    build: BuildMetadata,
    get_fingerprint: Callable[[str], str | None],
) -> list[str]:
    """Return the tables in the build's scope that it has not completed yet, dimensions first."""
    stored = {
        name: target.manifest(name) for name in target.names() if name in MART_TABLES
    }
    manifests = dict.fromkeys(MART_TABLES, {}) | stored
    in_scope = {
        *names,
        *(name for name in stored if stored[name].get("basis") != build.basis),
    }
    # An interrupted build may have reassigned a dimension's surrogate keys without rebuilding all its facts.
    in_scope |= {
        name
        for name in stored
        if stored[name].get("keys", {}) != _get_dimension_versions(manifests.get, name)
    }
    stored_fingerprints = {
        dim: manifests[dim].get("source")
        for name in in_scope
        for dim in _get_referenced_dimensions(name)
    }
    in_scope |= {
        name
        for name, fingerprint in stored_fingerprints.items()
        if fingerprint is None or fingerprint != get_fingerprint(name)
    }
    in_scope |= {name for name in stored if _get_referenced_dimensions(name) & in_scope}
    incomplete = {name for name in in_scope if manifests[name].get("build") != build.id}
    return [
        name
        for name in MART_TABLES
        if name in in_scope and {name, *_get_referenced_dimensions(name)} & incomplete
    ]


def _get_dimension_versions(
    get_manifest: Callable[[str], dict[str, Any]], name: str
) -> dict[str, int | None]:
    """Return the current version of each dimension that the table references."""
    return {
        dimension: get_manifest(dimension).get("edition")
        for dimension in _get_referenced_dimensions(name)
    }


def _get_referenced_dimensions(name: str) -> set[str]:
    return {foreign_key.dimension for foreign_key in MART_TABLES[name].links}


def _store(
    target: TableFolder,
    name: str,
    df: DataFrame,
    properties: dict[str, Any],
    load_time: datetime,
) -> None:
    """Write one table. Transaction facts are partitioned by year and sorted by date.

    Parquet statistics then let a narrow date filter skip most of a year, without the many small files or
    the extra shuffle that monthly partitions would cost. Bloom filters provide the same data skipping for
    customer and item filters.
    """
    table_spec = MART_TABLES[name]
    partition_by = []
    bloom_filter_cols = []
    if name != DIM_DATE:
        df = df.withColumn(LOAD_TIME_COL, timestamp_ntz_literal(load_time))
    if table_spec.date:
        partition_by = [YEAR_PARTITION_COL]
        bloom_filter_cols = ["customer", "item_code"]
        df = df.withColumn(
            YEAR_PARTITION_COL, F.expr(f"int({table_spec.date_id} div 10000)")
        )
        df = df.sortWithinPartitions(YEAR_PARTITION_COL, table_spec.date)
    target.replace(
        name,
        df,
        partition_by,
        properties,
        bloom_filter_cols,
        measure_text=name not in FACTS,
    )
