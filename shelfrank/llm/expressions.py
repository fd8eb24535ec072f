"""Column expression helpers for large arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    inline,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once, rather than once per element inside a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(struct_col: Column) -> Column:
    """Expand a struct into columns via a generator, which the optimizer won't copy into later filters or projections."""
    return inline(F.array(struct_col))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n). Appending one element at a time would be O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan_levels(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return let(
        values.cast("array<int>"),
        lambda array: aggregate(scan_levels(array), array, scan_step),
    )


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
