"""Exceptions for expected job failures."""


class TapelakeError(Exception):
    """Base class for expected job failures. Subclasses identify the common causes."""


class MissingInputError(TapelakeError):
    """A required table or directory does not exist."""


class EmptyResultError(TapelakeError):
    """The job would have overwritten a table with an empty result."""


class UnknownNameError(TapelakeError):
    """The requested group, table or view does not exist."""


class ConfigurationError(TapelakeError):
    """The job cannot start because its configuration is invalid or unsupported."""
