"""Exceptions raised to abort a job."""


class FleetFeedError(Exception):
    """Base class for expected job failures. The message explains how to resolve the error."""


class BadLinesError(FleetFeedError):
    """Raised when the input contains an invalid line in strict mode."""


class OutputExistsError(FleetFeedError):
    """Raised when a job would overwrite the output of a previous run."""


class CheckFailedError(FleetFeedError):
    """Raised when a result violates an invariant that the job guarantees."""
