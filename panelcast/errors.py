"""Exceptions for invalid input data or settings."""


class PanelcastError(ValueError):
    """Base class for errors caused by a job's input data or settings."""


class UnseenLabelError(PanelcastError):
    """Raised in strict mode for a store or department not seen during training."""


class InvalidDateError(PanelcastError):
    """Raised in strict mode for a string that is not a valid date."""


class TooFewRowsError(PanelcastError):
    """Raised when there are not enough rows to train a model or populate every fold."""


class InvalidSettingError(PanelcastError):
    """Raised when a model parameter or job setting is out of range or unsupported."""
