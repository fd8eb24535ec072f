"""Helpers for comparing Spark results with DuckDB reference queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from shelfrank.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, statement: str, **tables: pa.Table) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and any additional ``tables``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def assert_same_table(result: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert result.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    actual = result.toArrow()
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (name, "ascending")
        for name, dtype in result.dtypes
        if dtype != "double" and "array" not in dtype
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in result.columns:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name}"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths of {name}"
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(),
            expected.drop_null(),
            rtol=1e-9,
            atol=1e-12,
            err_msg=name,
        )
    else:
        np.testing.assert_array_equal(
            np.array(actual.drop_null()), np.array(expected.drop_null()), err_msg=name
        )
