"""Exceptions raised by jobs, with user-facing messages."""


class MissingInputError(RuntimeError):
    """Raised when a required job input is missing or unreadable."""
