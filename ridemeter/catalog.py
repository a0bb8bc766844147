"""Catalog of the jobs that run on a directory of ride tables, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridemeter import plans, streaming

TableJob = Callable[[SparkSession, str], DataFrame]


def discover_table_jobs() -> dict[str, TableJob]:
    """Find all functions with the signature ``(spark, data_dir)`` in ``plans`` and ``streaming``."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_job_description(job: TableJob) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
