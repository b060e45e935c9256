"""Exceptions raised when a job's input or output is invalid."""


class StopgaugeError(Exception):
    """Base class for this package's exceptions."""


class MissingTableError(StopgaugeError, LookupError):
    """A required table has not been loaded or built."""


class MissingColumnError(StopgaugeError, LookupError):
    """A raw table is missing a column required by staging."""


class CoordinateSystemError(StopgaugeError):
    """A boundary file's coordinate reference system (CRS) differs from the one used for stops."""


class MalformedFileError(StopgaugeError):
    """An input file cannot be parsed as a table."""


class ChecksFailedError(StopgaugeError):
    """At least one relation failed its data quality checks or depends on one that did."""


class ReconciliationError(StopgaugeError):
    """The weighted report does not reconcile with the legacy report."""
