"""Registry for looking up built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.plans import (
    customers,
    loading,
    predictions,
    products,
    quality,
    reports,
    sales,
    streams,
    updates,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in (
            reports,
            loading,
            quality,
            updates,
            sales,
            products,
            customers,
            predictions,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
