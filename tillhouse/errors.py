"""Exceptions raised by Tillhouse jobs."""


class TillhouseError(Exception):
    """Base class for all library-specific errors."""


class InputError(TillhouseError):
    """The input is missing or contains no loadable records."""


class KeyViolationError(TillhouseError):
    """A write would violate a primary or foreign key constraint."""


class StorageError(TillhouseError):
    """A directory, table or database cannot be used for the requested operation."""
