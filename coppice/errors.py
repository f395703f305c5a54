"""Exceptions for expected job failures."""


class JobError(Exception):
    """Base class for expected job failures. The message explains the cause."""


class NotFoundError(JobError, LookupError):
    """A table, environment, query or model version does not exist."""


class EmptyTrainingSetError(JobError, ValueError):
    """The training set has no rows."""


class ValidationFailedError(JobError, ValueError):
    """The latest model version fails at least one acceptance threshold."""


class SignatureMismatchError(JobError, ValueError):
    """An input column required by the model signature is missing or has an incompatible type."""
