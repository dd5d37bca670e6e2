"""Job discovery for the command-line interface."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from custodymart import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the batch and streaming ``jobs`` modules, keyed by name."""
    plan_packages = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, "custodymart.plans.")
        if module.ispkg
    ]
    modules = [
        import_module(f"{package}.jobs")
        for package in (*plan_packages, "custodymart.streaming")
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
