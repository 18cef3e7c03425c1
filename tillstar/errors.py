"""Exceptions raised by jobs."""


class MartError(Exception):
    """Base class of the errors raised by this library."""


class ConfigurationError(MartError):
    """The session or the arguments do not allow the job to run safely."""


class MissingColumnsError(MartError):
    """An input is missing required columns."""


class MissingTableError(MartError):
    """An input table does not exist in the table store."""


class LoadConflictError(MartError):
    """The warehouse no longer matches the state that the load was based on."""


class RowCountMismatchError(MartError):
    """A step dropped or duplicated rows."""


def require_equal_counts(label: str, actual: int, expected: int) -> None:
    """Raise `RowCountMismatchError` if the actual and expected row counts differ."""
    if actual != expected:
        raise RowCountMismatchError(f"{label}: {actual} rows instead of {expected}")
