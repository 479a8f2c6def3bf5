"""Row count reconciliation, which checks that no job step loses or adds rows."""

from __future__ import annotations

from typing import NamedTuple

PASSED = "passed"


class ReconciliationError(RuntimeError):
    """Raised when a step's output does not reconcile with its input."""


class ControlTotal(NamedTuple):
    """Record count and total sales (in thousands, if reported) for one ``outcome`` at one ``stage`` of a run."""

    stage: str
    outcome: str
    records: int
    total_sales: float | None = None


def check_counts_match(label: str, expected: int, actual: int) -> None:
    """Raise :class:`ReconciliationError` if the expected and actual counts differ."""
    if expected != actual:
        raise ReconciliationError(
            f"The {label} do not add up: {expected} were due, and {actual} are accounted for"
        )
