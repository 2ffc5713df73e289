"""Exceptions raised for expected job failures."""

from collections.abc import Mapping


class MissingTableError(LookupError):
    """Raised when a required input table does not exist."""

    def __init__(self, name: str, location: str):
        super().__init__(f"table {name} not found in {location}")
        self.name = name


class ForeignKeyViolationError(ValueError):
    """Raised when incoming rows reference dimension members that are missing from the warehouse."""


class IncompleteBackupError(RuntimeError):
    """Raised when restoring from a backup that never completed or is missing files."""


class StageError(RuntimeError):
    """Raised when steps of a run fail; ``failures`` maps each step name to its exception."""

    def __init__(self, failures: Mapping[str, Exception]):
        super().__init__(
            "; ".join(f"{step} failed: {error}" for step, error in failures.items())
        )
        self.failures = dict(failures)
        self.__cause__ = next(iter(failures.values()))
