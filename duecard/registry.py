"""The named queries: ready-made jobs that take a session and a folder of tables, and return a DataFrame."""

from collections.abc import Callable
from functools import wraps
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from duecard.session import apply_tuning_defaults

Query = Callable[..., DataFrame]

# Each of these packages defines its named queries in a module called `queries`.
_PACKAGES = ("plans", "desk", "loading", "upkeep", "publishing", "streaming", "models")

_query_registry: dict[str, Query] = {}


def named_query(function: Query) -> Query:
    """Offer a function of (spark, folder) under its name. It will tune whichever session it is run in."""

    @wraps(function)
    def query(spark: SparkSession, *args: object, **options: object) -> DataFrame:
        return function(apply_tuning_defaults(spark), *args, **options)

    _query_registry[function.__name__] = query
    return query


def named_queries() -> dict[str, Query]:
    """Every named query, in alphabetical order."""
    for package in _PACKAGES:
        import_module(f"duecard.{package}.queries")
    return dict(sorted(_query_registry.items()))
