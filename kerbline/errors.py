"""Exceptions that jobs raise to avoid publishing potentially incorrect results."""


class KerblineError(Exception):
    """Base class for all Kerbline exceptions."""


class TargetBusyError(KerblineError):
    """The target is in use by another writer."""


class ReconciliationError(KerblineError):
    """Written data failed a count or integrity check."""
