"""Predefined queries with the signature ``query(spark, data_dir)``.

``data_dir`` contains one ``<table>.parquet`` per table and is treated as read-only. A query that wraps a
write job runs it against a trial warehouse in the shared scratch directory and returns the written
data. Each ``*_sql`` module defines its companion module's expected results in DuckDB SQL, for the tests.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from typing import get_type_hints

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        import_module(module.name)
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    hints = get_type_hints(function)
    return list(hints)[:2] == ["spark", "data_dir"] and hints["return"] is DataFrame
