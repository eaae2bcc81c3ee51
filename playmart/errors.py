"""Exceptions raised by Playmart jobs."""


class InputRefused(ValueError):
    """An input failed validation. No data was modified."""


class SchemaMismatchError(InputRefused):
    """A declared column is missing or has the wrong type."""


class KeyViolationError(InputRefused):
    """A primary key is null, duplicated or reserved."""


class LoadFailed(RuntimeError):
    """A required warehouse load failed."""
