"""Validate and deduplicate interaction records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from shelfrank.functions.ratings import has_ids, is_rated
from shelfrank.model import Sides
from shelfrank.operators.id_maps import select_id_map
from shelfrank.operators.skew import lookup_join_all
from shelfrank.schemas import PAIR_COLUMNS, SIDES

MAX_RATING = 5


def flag_invalid_interactions(interactions: DataFrame, id_maps: Sides) -> DataFrame:
    """Add a ``reason`` column with the first failed validation check, or null if the row is valid."""
    id_lookups = {
        f"{side}_id": select_id_map(id_maps, side)
        .select(col("csv_id").alias(f"{side}_id"), lit(True).alias(f"{side}_mapped"))
        .distinct()
        for side in SIDES
    }
    reason = (
        when(~has_ids(), "null_id")
        .when(_is_null_or_out_of_range("rating", MAX_RATING), "bad_rating")
        .when(
            _is_null_or_out_of_range("is_read", 1)
            | _is_null_or_out_of_range("is_reviewed", 1),
            "bad_flag",
        )
        .when(col("user_mapped").isNull(), "unmapped_user")
        .when(col("book_mapped").isNull(), "unmapped_book")
    )
    return lookup_join_all(interactions, id_lookups, "left").select(
        *interactions.columns, reason.alias("reason")
    )


def deduplicate_pairs(interactions: DataFrame) -> DataFrame:
    """Deduplicate to one row per user-book pair, keeping the maximum of each column.

    ``n_rows`` counts the pair's input rows and ``n_ratings`` its distinct ratings. A pair with multiple
    ratings would otherwise appear in the training data more than once.
    """
    return (
        interactions.filter(has_ids())
        .groupBy(*PAIR_COLUMNS)
        .agg(
            *(F.max(name).alias(name) for name in ("is_read", "rating", "is_reviewed")),
            count("*").alias("n_rows"),
            count_distinct(when(is_rated(), col("rating"))).alias("n_ratings"),
        )
    )


def _is_null_or_out_of_range(column: str, max_value: int) -> Column:
    return col(column).isNull() | ~col(column).between(0, max_value)
