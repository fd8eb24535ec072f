"""Double-precision vector arithmetic on array columns."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    expr,
    lit,
    split,
    sqrt,
)

from shelfrank.config import ALS_RANK


def dot(left_col: str, right_col: str) -> Column:
    """Compute the dot product of two array columns, or null if either is null.

    Spark interprets higher-order functions but uses codegen for plain arithmetic, which is five times as fast,
    so the sum is unrolled for vectors of the default rank.
    """
    x, y = f"`{left_col}`", f"`{right_col}`"
    unrolled_sql = _balanced_sum_sql(
        [f"double(get({x}, {i})) * double(get({y}, {i}))" for i in range(ALS_RANK)]
    )
    fallback_sql = f"aggregate(zip_with({x}, {y}, (a, b) -> double(a) * b), 0D, (total, ab) -> total + ab)"
    return expr(
        f"if(size({x}) = {ALS_RANK} AND size({y}) = {ALS_RANK}, 0D + {unrolled_sql}, {fallback_sql})"
    )


def squared_norm(vector_col: str) -> Column:
    return aggregate(vector_col, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def length(vector_col: str) -> Column:
    return sqrt(squared_norm(vector_col))


def is_zero(vector_col: str) -> Column:
    return (array_min(vector_col) == 0) & (array_max(vector_col) == 0)


def array_literal(values: np.ndarray) -> Column:
    """Build an array literal from a single string, since ``lit`` makes one JVM call per element."""
    element_type = {"int32": "INT", "int64": "BIGINT", "float64": "DOUBLE"}[
        values.dtype.name
    ]
    string_array = (
        split(lit(",".join(map(str, values.tolist()))), ",") if len(values) else array()
    )
    return string_array.cast(f"ARRAY<{element_type}>")


def _balanced_sum_sql(terms: list[str]) -> str:
    """Build a SQL sum as a balanced binary tree to keep the expression shallow."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )
