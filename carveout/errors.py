"""Exceptions raised when a job cannot run or publish its output."""

from collections.abc import Mapping


class CarveoutError(ValueError):
    """Base class for all carveout errors."""


class PlanError(CarveoutError):
    """A plan is malformed or references a table or column missing from the data."""


class TenantError(CarveoutError):
    """A requested tenant is unknown, has no type or was requested inconsistently."""


class UnknownTenantError(TenantError):
    """The requested name was not found in the tenant table."""


class UntypedTenantError(TenantError):
    """The job requires a tenant type, but the tenant has none."""


class StorageError(CarveoutError):
    """A source or target is not in the state the job requires."""


class BrokenReferenceError(CarveoutError):
    """Publishing was aborted because the output would violate referential integrity."""

    def __init__(self, broken_rows: Mapping[str, int]):
        self.broken_rows = dict(broken_rows)
        details = ", ".join(
            f"{name} ({count} rows)" for name, count in sorted(broken_rows.items())
        )
        super().__init__(f"broken references: {details}")
