"""Predicates on interaction columns. A null input never satisfies a predicate."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_rated() -> Column:
    """Check for an explicit rating. A rating of 0 means the book is shelved but unrated."""
    return col("rating") != 0


def is_liked() -> Column:
    """Check for a positive rating, which counts as a preference for the book."""
    return col("rating") > 0


def has_ids() -> Column:
    return col("user_id").isNotNull() & col("book_id").isNotNull()
