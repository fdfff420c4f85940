"""Exceptions raised for invalid or missing job input."""


class InputError(ValueError):
    """Raised when the input is invalid. The message gives the reason."""


class MissingInputError(InputError):
    """Raised when a source, stored dataset or saved model is missing or empty."""
