"""Registry of the queries and jobs that can be run by name.

A *query* takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` holds the input tables as
``<table>.parquet``. A *job* takes its input and output paths. A query that exposes a job's result runs
that job, writing to a new directory under ``spark.checkpoint.dir``.
"""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

Function = TypeVar("Function", bound=Callable)

PACKAGES = ("panelcast.plans", "panelcast.streaming")
_queries: dict[str, Callable] = {}
_jobs: dict[str, Callable] = {}


def query(function: Function) -> Function:
    """Register a function as a query. See :func:`get_queries`."""
    _queries[function.__name__] = function
    return function


def job(function: Function) -> Function:
    """Register a function as a job. See :func:`get_jobs`."""
    _jobs[function.__name__] = function
    return function


def get_queries() -> dict[str, Callable]:
    _import_modules()
    return dict(sorted(_queries.items()))


def get_jobs() -> dict[str, Callable]:
    _import_modules()
    return dict(sorted(_jobs.items()))


def _import_modules() -> None:
    for package in PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
