"""Registry of built-in jobs for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelcast.queries import (
    accuracy,
    audits,
    deliveries,
    features,
    forecasting,
    insights,
    streams,
    training,
    tuning,
    upkeep,
)

JOB_MODULES = (
    forecasting,
    deliveries,
    audits,
    features,
    tuning,
    training,
    accuracy,
    insights,
    upkeep,
    streams,
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
