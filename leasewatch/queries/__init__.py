"""Predefined queries. Each takes a SparkSession and the directory of the input tables.

Queries that run a job write to a new directory in the shared scratch space. To choose the output
directory, call the job in ``leasewatch.jobs`` or ``leasewatch.streaming`` directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leasewatch.queries import (
    analytics,
    archive,
    audits,
    deliveries,
    inference,
    leases,
    mail,
    steps,
    streams,
)

QUERY_MODULES = (
    deliveries,
    leases,
    mail,
    audits,
    analytics,
    archive,
    streams,
    inference,
    steps,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, ordered by module."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
