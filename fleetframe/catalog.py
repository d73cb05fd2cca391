"""Registry of runnable jobs by name, discovered from the public functions in ``fleetframe.plans``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from fleetframe.plans import (
    builds,
    calls,
    containers,
    exports,
    images,
    ingestion,
    inventory,
    loading,
    logs,
    models,
    rollouts,
    streams,
)

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the jobs that take ``(spark, data_dir)``."""
    return _discover_jobs(
        ingestion,
        containers,
        inventory,
        images,
        rollouts,
        exports,
        logs,
        calls,
        builds,
        streams,
        models,
    )


def loaders() -> dict[str, Job]:
    """Return the jobs that load external files."""
    return _discover_jobs(loading)


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] == "DataFrame"
    }
