"""Job registry. A job is a function that takes a session and a source location and returns a DataFrame."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
_Function = TypeVar("_Function", bound=Job)

_PACKAGES = ("plans", "quality", "maintenance", "analytics", "streaming", "models")
_job_registry: dict[str, Job] = {}


def job(function: _Function) -> _Function:
    """Register a function as a CLI job under its own name and return it unchanged."""
    _job_registry[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for name in _PACKAGES:
        package = importlib.import_module(f"tillstar.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
