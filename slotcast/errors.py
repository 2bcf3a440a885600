"""Exceptions raised to abort a job."""


class DataCheckError(ValueError):
    """Raised when an input, feature matrix or forecast fails validation."""
