"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from tallyloom.plans.refresh import full_refresh
from tallyloom.sources.export import ExportSource
from tallyloom.warehouse.mart import Mart
from tallyloom.warehouse.storage import DEFAULT_AS_OF, open_mart
from tests.support.exports import sample_path, write_cleaned_copy, write_export
from tests.support.messy import write_messy_export
from tests.support.spark import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_export() -> str:
    return sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_export() -> str:
    return sample_path("sf0.1")


@pytest.fixture(scope="session")
def messy_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_messy_export(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def cleaned_messy_export(
    messy_export: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_cleaned_copy(messy_export, tmp_path_factory.mktemp("cleaned"))


@pytest.fixture(scope="session")
def messy_warehouse(
    spark: SparkSession, messy_export: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Path to a warehouse built by a full refresh of the messy export. Tests must not modify it."""
    path = str(tmp_path_factory.mktemp("warehouse"))
    full_refresh(ExportSource(spark, messy_export), path, DEFAULT_AS_OF)
    return path


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def export(tmp_path: Path) -> Callable[..., str]:
    """Factory that writes an export from rows keyed by table name and returns its path."""
    counter = count()
    return lambda **tables: write_export(tmp_path / f"export-{next(counter)}", **tables)


@pytest.fixture
def mart(spark: SparkSession, export: Callable[..., str]) -> Callable[..., Mart]:
    """Factory that derives a mart from rows keyed by table name."""
    return lambda **tables: open_mart(spark, export(**tables))


@pytest.fixture
def database_url() -> str:
    """JDBC URL of a new in-memory Derby database in the Spark driver's JVM."""
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture
def target(tmp_path: Path) -> str:
    """An output path that does not exist yet."""
    return str(tmp_path / "target")
