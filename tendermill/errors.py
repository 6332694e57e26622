"""Job exceptions and shared checks for required columns and row counts."""

from collections.abc import Iterable


class TendermillError(Exception):
    """Base class for errors raised explicitly by a job."""


class MissingColumnsError(TendermillError):
    """An input or target is missing required columns."""


class WarehouseNotReadyError(TendermillError):
    """A table that the job reads or loads does not exist."""


class DataQualityError(TendermillError):
    """A strict check found rows that violate a data quality rule."""


class UnmappedMemberError(DataQualityError):
    """Rows reference a unit, modality or status that is missing from the dimension tables."""

    def __init__(self, rows_by_error_code: dict[int, int]):
        self.error_codes = sorted(rows_by_error_code)
        details = (
            f"error {code} ({rows_by_error_code[code]} rows)"
            for code in self.error_codes
        )
        super().__init__(
            "Rows cannot be mapped to the dimensions: " + ", ".join(details)
        )


class InjectedFailureError(TendermillError):
    """A job aborted at a configured point to simulate a failure."""


class ReconciliationError(TendermillError):
    """The written rows do not reconcile with the expected rows."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], context: str, hint: str = ""
) -> None:
    """Raise if any required column is missing. Case-sensitive, unlike Spark's resolver."""
    available = set(columns)
    missing = ", ".join(name for name in required if name not in available)
    if missing:
        message = f"{context} is missing required columns: {missing}. {hint}"
        raise MissingColumnsError(message.strip())


def reconcile_row_counts(context: str, expected: int, actual: int) -> None:
    """Raise if two independently computed row counts differ."""
    if expected != actual:
        raise ReconciliationError(
            f"{context}: expected {expected:,} rows but found {actual:,}"
        )
