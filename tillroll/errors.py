"""Custom exceptions raised by jobs."""

from collections.abc import Iterable


class MissingColumnsError(ValueError):
    """The input is missing required columns."""

    def __init__(self, columns: Iterable[str]):
        self.columns = tuple(columns)
        super().__init__(f"missing required columns: {', '.join(self.columns)}")


class BadInputError(ValueError):
    """An archive, file, header, record or date is invalid and the job is configured to abort."""


class StageError(RuntimeError):
    """A pipeline stage failed. The original exception is chained as the cause."""

    def __init__(self, stage: str, cause: BaseException):
        self.stage = stage
        super().__init__(f"stage '{stage}' failed: {cause}")


class DatabaseError(RuntimeError):
    """A database connection or write failed. The message contains no credentials."""
