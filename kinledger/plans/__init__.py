"""Spark jobs. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Jobs that write output also take ``out_dir``, the warehouse root directory.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in this package, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.walk_packages(__path__, f"{__name__}.")
    )
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if func.__module__ == module.__name__ and _is_job(func)
    }


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not func.__name__.startswith("_")
    )
