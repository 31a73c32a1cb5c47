"""Predefined jobs over an export directory, each a function of ``(spark, data_dir)``.

A plan applies operators to the tables of an export (see :mod:`tillflow.sources.exports`) and
returns a DataFrame. Plans that write data use a new directory under ``spark.checkpoint.dir``.
Each plan module has a matching ``*_sql`` module with DuckDB reference queries for the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import (
    dashboard,
    federated,
    intake,
    marts,
    quality,
    semantic,
    storage,
    streams,
    topic,
)

_MODULES = (
    intake,
    topic,
    streams,
    storage,
    dashboard,
    federated,
    semantic,
    quality,
    marts,
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plan functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
