"""Job registry. A job is a function that takes ``(spark, source, **options)`` and returns a DataFrame."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
_AnyJob = TypeVar("_AnyJob", bound=Job)

_JOB_PACKAGES = ("vetload.plans", "vetload.streaming", "vetload.models")
_jobs: dict[str, Job] = {}


def job(function: _AnyJob) -> _AnyJob:
    """Register ``function`` as a CLI job under its own name and return it unwrapped."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package_name in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package_name).__path__, f"{package_name}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
