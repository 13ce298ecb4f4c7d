"""Lease-expiry reminders and analytics over many property portfolios, on PySpark."""

from leasewatch.rules import (
    CORRECTED_RULES,
    DEFAULT_RULES,
    AddressLayout,
    Rules,
    StatusLayout,
)
from leasewatch.session import build_session

__all__ = [
    "CORRECTED_RULES",
    "DEFAULT_RULES",
    "AddressLayout",
    "Rules",
    "StatusLayout",
    "build_session",
]
