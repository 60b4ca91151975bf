"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of stored tables.

Each query binds operators or jobs to their input tables. Where a result can be expressed in SQL,
``sql/`` has an independent implementation with the same name, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "jobs",
    "workbooks",
    "sheets",
    "lookups",
    "students",
    "outcomes",
    "backlogs",
    "statuses",
    "streams",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
