"""Exceptions raised by warehouse loads and reports."""

from __future__ import annotations

from collections.abc import Iterator, Sized
from contextlib import contextmanager


class WarehouseError(Exception):
    """Base class for all errors raised by this library."""


class UnknownNameError(WarehouseError, ValueError):
    """Raised when a requested table, measure or field does not exist."""


class MissingColumnsError(WarehouseError):
    """Raised when a source table is missing required columns."""


class InvalidIdsError(WarehouseError):
    """Raised when a table has null or duplicate IDs, which would drop or duplicate rows in a join."""


class IncompleteTableError(WarehouseError):
    """Raised when a table was never written or its last write did not complete."""


class FailedChecksError(WarehouseError):
    """Raised when validation checks fail and the caller requested to stop on failure."""

    def __init__(self, failed_checks: Sized) -> None:
        super().__init__(f"{len(failed_checks)} of the checks failed")


class StepFailedError(WarehouseError):
    """Raised when a load stage, or a table within a stage, fails. ``step`` identifies which one."""

    def __init__(self, step: str, cause: Exception) -> None:
        super().__init__(f"{step} failed: {cause}")
        self.step = step


@contextmanager
def named_step(step: str) -> Iterator[None]:
    """Wrap any exception raised inside the block in a ``StepFailedError`` for ``step``."""
    try:
        yield
    except Exception as error:
        raise StepFailedError(step, error) from error
