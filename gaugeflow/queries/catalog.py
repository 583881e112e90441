"""Look up built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugeflow.queries import (
    collection,
    hydrology,
    inventories,
    modelling,
    parsing,
    planning,
    pool,
    selection,
    stores,
    streams,
)

QUERY_MODULES = (
    parsing,
    inventories,
    selection,
    planning,
    collection,
    stores,
    pool,
    hydrology,
    streams,
    modelling,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
