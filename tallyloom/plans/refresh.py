"""The daily full refresh, from source to validated mart."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyloom.errors import named_step
from tallyloom.functions.dates import DEFAULT_CALENDAR, Period
from tallyloom.parallel import for_each_table
from tallyloom.plans.build import build_mart
from tallyloom.plans.extract import ingest_raw
from tallyloom.plans.publish import register_views
from tallyloom.plans.stage import validate_no_id_collisions, write_staging
from tallyloom.quality import FAIL
from tallyloom.quality.keys import check_child_ids
from tallyloom.quality.load import SAMPLE_QUERIES, validate_load
from tallyloom.quality.readiness import validate_readiness
from tallyloom.sources import TableSource
from tallyloom.sources.folder import TableFolder
from tallyloom.warehouse.mart import Mart, StoredMart
from tallyloom.warehouse.rules import StagingRule
from tallyloom.warehouse.staging import Staging
from tallyloom.warehouse.storage import WarehouseFolders
from tallyloom.warehouse.tables import MART_TABLES, READINESS_FACTS

log = logging.getLogger(__name__)

VALIDATIONS: dict[str, Callable[[Mart], DataFrame]] = {
    "load_checks": validate_load,
    "child_id_checks": check_child_ids,
    "readiness_checks": lambda mart: validate_readiness(
        {name: mart.linked(name) for name in READINESS_FACTS}
    ),
}


class RefreshResult(NamedTuple):
    """The result of a completed full refresh."""

    mart: StoredMart
    failed_checks: list[Row]


def full_refresh(
    source: TableSource,
    target: str,
    as_of: date,
    *,
    load_time: datetime | None = None,
    calendar: Period = DEFAULT_CALENDAR,
    rules: Mapping[str, StagingRule] | None = None,
) -> RefreshResult:
    """Overwrite the raw, staging and mart layers under ``target``, validate them and register the mart as views.

    A failed step aborts the run with a ``StepFailedError`` that names the step. Failed data-quality
    checks do not abort it; they are stored, logged and returned.
    """
    folders = WarehouseFolders(source.spark, target)
    with named_step("extract"):
        ingest_results = ingest_raw(source, folders.raw)
    with named_step("staging"):
        cleaned_staging = Staging(folders.raw, rules)
        validate_no_id_collisions(
            source,
            cleaned_staging,
            unchanged=[
                result.table_name
                for result in ingest_results
                if not result.cleaned_rows
            ],
        )
        staging = write_staging(cleaned_staging, folders.staging)
    with named_step("mart"):
        mart = build_mart(
            staging, folders.mart, as_of, load_time=load_time, calendar=calendar
        )
    with named_step("validation"):
        row_counts = {result.table_name: result.row_count for result in ingest_results}
        row_counts |= {name: staging.recorded_rows(name) for name in staging.rules}
        row_counts |= {name: folders.mart.row_count(name) for name in MART_TABLES}
        failed_checks = validate_mart(mart, folders.validation, row_counts)
    register_views(mart)
    return RefreshResult(mart, failed_checks)


def validate_mart(
    mart: Mart, target: TableFolder, written: Mapping[str, int] | None = None
) -> list[Row]:
    """Write a small report per validation and samples of two fact tables; log and return the failed checks.

    ``written`` holds the row counts of the load that just finished and is passed to ``validate_load``.
    """
    reports = (
        VALIDATIONS
        | SAMPLE_QUERIES
        | {"load_checks": partial(validate_load, written=written)}
    )
    for_each_table(
        mart.spark,
        reports,
        lambda name: target.replace(name, reports[name](mart).hint("rebalance")),
    )
    failed_checks = [
        row
        for name in VALIDATIONS
        for row in target.read(name).filter(F.col("status") == FAIL).collect()
    ]
    for row in failed_checks:
        log.error("check failed: %s", row.asDict())
    return failed_checks
