"""Custom exceptions raised by ledger jobs."""


class LedgerError(Exception):
    """Base class for all exceptions in this package."""


class ConfigurationError(LedgerError):
    """A configuration value is missing or invalid."""


class SchemaMismatchError(LedgerError):
    """A declared column is missing from an input or has an incompatible type."""


class DataValidationError(LedgerError):
    """Data failed validation. ``findings`` holds the report rows describing the violations."""

    def __init__(self, message: str, findings: list | None = None):
        self.findings = findings or []
        super().__init__(f"{message}: {self.findings}" if self.findings else message)


class ConvergenceError(LedgerError):
    """An algorithm did not converge within its iteration limit."""


class ModelUnavailableError(LedgerError):
    """A model is down, denied access, or failed to return the embeddings a job requires."""
