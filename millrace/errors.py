"""Exceptions raised by Millrace jobs."""


class MillraceError(Exception):
    """Base class for all Millrace errors."""


class SourceError(MillraceError):
    """A required database, table or column is missing or empty."""


class SchemaConflictError(MillraceError):
    """A batch has a column whose type is incompatible with the target table's schema."""


class DuplicateKeyError(MillraceError):
    """A batch contains duplicate keys and no ordering is available to resolve them."""


class UnsafeOverwriteError(MillraceError):
    """An export would overwrite files that do not belong to a previous export."""


class AuditFailedError(MillraceError):
    """A candidate table failed an audit check and was not published."""


class ConvergenceError(MillraceError):
    """An iterative job reached its iteration limit without converging."""
