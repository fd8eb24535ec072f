"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.queries import (
    cleaning,
    evaluation,
    preparation,
    profiling,
    recommendations,
    search,
    splitting,
    streams,
    training,
)
from shelfrank.sources.versions import replace_table

QUERY_MODULES = (
    cleaning,
    profiling,
    splitting,
    preparation,
    training,
    recommendations,
    evaluation,
    search,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run a built-in query over a data directory. If ``target`` is set, overwrite that table with the result."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(QUERIES)}"
        )
    result = QUERIES[name](spark, data_dir)
    return result if target is None else replace_table(result, target)


def describe_queries() -> str:
    """Return the name and docstring of each query as help text."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )
