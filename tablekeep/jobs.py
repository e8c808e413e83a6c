"""Job discovery."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from tablekeep import models, plans, streaming

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(module: ModuleType) -> Jobs:
    """Return a module's public functions whose first two parameters are `spark` and `input_dir`, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
        and not name.startswith("_")
    }


def all_jobs() -> Jobs:
    """Return all jobs for the rental and social tables, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= discover_jobs(import_module(module.name))
    return dict(sorted(jobs.items()))
