"""Prepare (user, book, rating) training triples from interactions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfrank.config import SEED, TRAINING_FRACTION, USER_SAMPLE_FRACTION
from shelfrank.functions.draws import uniform
from shelfrank.functions.ratings import has_ids, is_rated
from shelfrank.model import Splits
from shelfrank.operators.skew import lookup_join
from shelfrank.schemas import INTERACTIONS_SCHEMA, PAIR_COLUMNS, TRIPLE_COLUMNS
from shelfrank.sources.scratch import materialize


def project_interactions(
    df: DataFrame, columns: Iterable[str] = INTERACTIONS_SCHEMA, **source_columns: str
) -> DataFrame:
    """Select and cast interaction columns. ``book_id="item"`` reads ``book_id`` from the column ``item``."""
    cast_columns = (
        col(source_columns.get(name, name)).cast(INTERACTIONS_SCHEMA[name]).alias(name)
        for name in columns
    )
    return df.select(*cast_columns)


def distinct_triples(df: DataFrame) -> DataFrame:
    """Deduplicate (user, book, rating) triples. A pair with two different ratings keeps both."""
    return df.select(*TRIPLE_COLUMNS).distinct()


def rated_triples(df: DataFrame) -> DataFrame:
    """Return the distinct triples that have both ids and a rating."""
    return distinct_triples(df.filter(has_ids() & is_rated()))


def distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values."""
    return df.select("user_id").filter(col("user_id").isNotNull()).distinct()


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the rows whose user appears in ``users``, which should be deduplicated."""
    return lookup_join(df, users, ["user_id"], "left_semi")


def prepare_training(splits: Splits) -> DataFrame:
    """Return the distinct rated training triples of validation and test users. Null book ids are kept."""
    users = materialize(distinct_users(splits.held_out()))
    return distinct_triples(
        filter_by_users(splits.train.select(*TRIPLE_COLUMNS).filter(is_rated()), users)
    )


def in_subsample(fraction: float = TRAINING_FRACTION, seed: int = SEED) -> Column:
    """Return a predicate that samples about ``fraction`` of user-book pairs, independently of their split."""
    return uniform("subsample", seed, *PAIR_COLUMNS) < _validate_fraction(fraction)


def in_user_sample(
    user_column: str, fraction: float = USER_SAMPLE_FRACTION, seed: int = SEED
) -> Column:
    """Return a predicate that samples about ``fraction`` of ``user_column`` values, regardless of their row counts."""
    return uniform("users", seed, user_column) < _validate_fraction(fraction)


def sample_at_least_one(
    users: DataFrame, fraction: float = USER_SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample a single-column DataFrame of users, always including the user with the lowest random value."""
    (user_column,) = users.columns
    fallback_user = users.orderBy(
        uniform("users", seed, user_column), user_column
    ).limit(1)
    return (
        users.filter(in_user_sample(user_column, fraction, seed))
        .union(fallback_user)
        .distinct()
    )


def _validate_fraction(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies between 0 and 1, got {fraction}")
    return fraction
