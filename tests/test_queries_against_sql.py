"""Check that every query with a reference SQL statement returns exactly the same result as that statement."""

import importlib
import inspect
import pkgutil

import pytest

import shelfrank.queries
from tests.compare import assert_same_table, run_sql


def collect_query_sql_pairs() -> list:
    """Pair each query function with the same-named upper-case constant in the matching ``*_sql`` module."""
    module_names = {
        module.name for module in pkgutil.iter_modules(shelfrank.queries.__path__)
    }
    pairs = []
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module, sql_module = (
            importlib.import_module(f"shelfrank.queries.{module_name}")
            for module_name in (name, f"{name}_sql")
        )
        for query_name, query in vars(query_module).items():
            if inspect.getmodule(query) is query_module and hasattr(
                sql_module, query_name.upper()
            ):
                pairs.append(
                    pytest.param(
                        query, getattr(sql_module, query_name.upper()), id=query_name
                    )
                )
    return pairs


pytestmark = pytest.mark.parametrize(("query", "statement"), collect_query_sql_pairs())


def test_matches_sql_on_medium_dataset(spark, medium_dir, query, statement):
    assert_same_table(query(spark, medium_dir), run_sql(medium_dir, statement))


def test_matches_sql_on_edge_cases(spark, odd_dir, query, statement):
    assert_same_table(query(spark, odd_dir), run_sql(odd_dir, statement))


def test_matches_sql_on_edge_cases_with_salting_and_tiling(
    spark, odd_dir, as_if_large, query, statement
):
    assert_same_table(query(spark, odd_dir), run_sql(odd_dir, statement))


def test_matches_sql_on_empty_tables(spark, empty_dir, query, statement):
    assert_same_table(query(spark, empty_dir), run_sql(empty_dir, statement))
