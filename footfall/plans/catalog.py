"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import (
    audience,
    ingest,
    items,
    learning,
    live,
    reports,
    sessions,
    upkeep,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingest, sessions, reports, upkeep, audience, items, live, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_date_parameters(query_name: str) -> dict[str, str]:
    """Map a query's date parameters (those after ``spark`` and ``data_dir``, such as a cutoff) to their defaults."""
    _, _, *date_params = inspect.signature(QUERIES[query_name]).parameters.values()
    return {param.name: param.default for param in date_params}
