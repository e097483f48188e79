"""Discover the predefined queries and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from firmatlas import queries

Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return a module's public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from every module in this package, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    )
    return {
        name: query
        for module in map(importlib.import_module, module_names)
        for name, query in get_module_queries(module).items()
    }
