"""Exceptions and warnings for invalid input, failed checks and write conflicts."""


class LinerNotesError(Exception):
    """Base class for this package's exceptions."""


class BadInputError(LinerNotesError):
    """Raised in strict mode for a fetch, archive line or page that would otherwise be quarantined."""


class KeyConflictError(LinerNotesError):
    """Raised when rows to be inserted have a primary key that already exists."""


class DataQualityError(LinerNotesError):
    """Raised when tables fail their data quality checks and are not published."""


class ConcurrentWriteError(LinerNotesError):
    """Raised when another job published to the same folder first."""


class KeyConflictWarning(UserWarning):
    """Issued when an insert stops early at a duplicate primary key."""
