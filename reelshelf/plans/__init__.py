"""Predefined queries. Each takes a session and a crawl table directory, and returns a DataFrame.

A query that wraps a job runs it in a new scratch directory and returns its output, which remains
readable until the application ends. To persist the output, call the job directly with a target.

Queries expressible in SQL have an independent implementation in `sql/<query name>.sql`; see
`definitions`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelshelf.plans import catalog, crawl, learning, reports, streams


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in this package, keyed by name."""
    return {
        name: function
        for module in (crawl, catalog, reports, streams, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
