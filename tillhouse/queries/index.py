"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    clients,
    deliveries,
    deposits,
    estimates,
    jobs,
    older_rules,
    products,
    quality,
    shopping,
    stores,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]

_WAREHOUSE_MODULES = (tables, jobs, quality, deliveries, deposits, older_rules, streams)
_ANALYSIS_MODULES = (clients, stores, products, shopping, estimates)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (*_WAREHOUSE_MODULES, *_ANALYSIS_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
