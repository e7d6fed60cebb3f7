"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedtide.plans import (
    activity,
    evaluation,
    feed,
    hashtags,
    history,
    models,
    sentiment,
    streams,
    texts,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    feed,
    streams,
    history,
    activity,
    hashtags,
    sentiment,
    texts,
    models,
    evaluation,
)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
