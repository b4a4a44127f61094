"""Exceptions raised by jobs."""


class JobError(Exception):
    """A job cannot continue. The message explains the cause to the operator."""


class InputError(JobError):
    """An input is missing or unusable."""


class QualityError(JobError):
    """Data violated its contract or failed a quality test. The results are recorded before this is raised."""
