"""Registry for looking up built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vaultloom.plans import (
    approximate,
    entities,
    graphs,
    ingestion,
    layout,
    loads,
    maintenance,
    models,
    quality,
    reports,
    streams,
)

_JOB_MODULES = (
    ingestion,
    loads,
    entities,
    layout,
    quality,
    maintenance,
    reports,
    streams,
    graphs,
    models,
    approximate,
)


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
