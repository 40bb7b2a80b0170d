"""One exception class per kind of failure a load can hit."""


class LoadError(Exception):
    """Base class of every failure raised by the loader."""


class SpecError(LoadError):
    """A load spec is malformed: missing section, unknown kind or mode."""


class StepError(LoadError):
    """A transformation step cannot be applied (for example a rename collision)."""


class SchemaCheckError(LoadError):
    """The landed rows do not have the expected column types."""


class QualityGateError(LoadError):
    """A quality rule failed; the batch is rejected as a whole."""

    def __init__(self, message: str, report=None):
        super().__init__(message)
        self.report = report


class MergeCardinalityError(LoadError):
    """Two batch rows match the same stored row in a merge."""


class TableExistsError(LoadError):
    """A create-only write found the table already present."""


class DecryptionError(LoadError):
    """A token failed authentication or padding checks."""
