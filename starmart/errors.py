"""Typed failures raised by loads and checks."""


class StarmartError(Exception):
    """Base class of every failure the library raises on purpose."""


class MissingInputError(StarmartError):
    """A source path, table or load date that a job needs does not exist."""


class EmptyBatchError(StarmartError):
    """A batch holds no records, which aborts its run."""


class SchemaSpecError(StarmartError):
    """The declared warehouse schema is empty or names an unknown type."""


class CheckFailedError(StarmartError):
    """A data check found violations; ``violations`` holds a few sample rows."""

    def __init__(self, message, violations=None):
        super().__init__(message)
        self.violations = violations or []
