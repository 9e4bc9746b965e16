"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from joblake.queries import (
    crawl,
    gold,
    history,
    jobs,
    market,
    models,
    silver,
    skills,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover the public functions in the query modules that are annotated to return a DataFrame."""
    return {
        name: function
        for module in (
            crawl,
            silver,
            gold,
            history,
            market,
            skills,
            jobs,
            streams,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
