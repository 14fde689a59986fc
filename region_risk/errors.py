"""Exceptions raised by jobs on missing or invalid input."""


class RegionRiskError(Exception):
    """Base class for errors that the user running a job can fix."""


class MissingColumnsError(RegionRiskError, ValueError):
    """A table is missing required columns."""


class MissingInputError(RegionRiskError, FileNotFoundError):
    """No data was found at any of an input's candidate paths."""


class NotEnoughDataError(RegionRiskError, ValueError):
    """The input is readable but contains too little data to process."""


class InvalidModelError(RegionRiskError, ValueError):
    """A saved model is incomplete."""


class StageError(RegionRiskError, RuntimeError):
    """A pipeline stage failed; the original exception is chained."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage
