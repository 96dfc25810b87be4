"""Exceptions raised to abort a job."""


class JobError(RuntimeError):
    """Raised when a job's input or output fails validation."""


class EmptyInputError(JobError):
    """Raised when the input has no rows, before anything is written."""


class IntegrityError(JobError):
    """Raised when the written data fails the job's integrity check."""
