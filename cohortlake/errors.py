"""Exceptions that callers may want to handle separately."""


class CheckFailed(RuntimeError):
    """A required data quality check failed, so the job cannot continue."""


class ConcurrentCommit(RuntimeError):
    """Another writer committed to a store first. Nothing was changed; retry the job."""
