"""Predefined queries, each a function that takes a SparkSession and a dataset directory.

Queries that can be expressed in SQL have a simple DuckDB reference implementation in
``sql/<name>.sql``, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopledger.queries import (
    customers,
    exports,
    files,
    jobs,
    loads,
    predictions,
    products,
    quality,
    sales,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    jobs,
    files,
    exports,
    quality,
    sales,
    products,
    customers,
    loads,
    streams,
    predictions,
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }
