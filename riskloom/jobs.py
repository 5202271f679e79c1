"""Registry of named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.analytics import queries as analytics
from riskloom.learning import queries as learning
from riskloom.plans import queries as plans
from riskloom.quality import queries as quality
from riskloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, in definition order."""
    return {
        name: member
        for module in (plans, quality, analytics, streaming, learning)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]
