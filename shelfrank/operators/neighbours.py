"""User-based k-nearest-neighbour recommendations: rank books by how many of a user's neighbours liked them."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    lit,
    log2,
    transform,
    when,
)

from shelfrank.config import SERVING_TOP_K, Limits
from shelfrank.frames import run_concurrently
from shelfrank.functions.draws import bucket
from shelfrank.kernels.lists import top_k_by_frequency
from shelfrank.model import Model
from shelfrank.operators.exact_search import (
    LISTS,
    exact_top_k_search,
    explode_ranked_lists,
    merge_top_k,
    exclude_self_matches,
)
from shelfrank.operators.recommending import known_users, liked_pairs
from shelfrank.operators.skew import N_SALTS_COLUMN, HotKeys
from shelfrank.schemas import PAIR_COLUMNS
from shelfrank.sources.scratch import materialize

N_NEIGHBOURS = 50


def recommend_by_neighbours(
    model: Model,
    users: DataFrame,
    interactions: DataFrame,
    n_neighbours: int = N_NEIGHBOURS,
    k: int = SERVING_TOP_K,
) -> DataFrame:
    """Return ``(user_id, list_pos, book_id, n_votes)`` for known ``users``, breaking ties by smaller book id.

    A user's neighbours are the other known users with the highest cosine similarity. Each votes once per liked book.
    """
    nearest = exact_top_k_search(
        known_users(model, users), model.by_id("user"), n_neighbours + 1, "cosine"
    )
    neighbours = exclude_self_matches(nearest, n_neighbours).select(
        "id", explode("ids").alias("voter")
    )
    votes = liked_pairs(interactions).withColumnRenamed("user_id", "voter")
    materialized = run_concurrently(
        users.sparkSession,
        [partial(materialize, neighbours), partial(materialize, votes)],
    )

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"id": batch["id"], **top_k_by_frequency(batch["books"], k)}
            )

    ranked_lists = merge_top_k(
        _collect_votes(*materialized).mapInArrow(count_votes, f"id BIGINT, {LISTS}"),
        ["id"],
        k,
    )
    return (
        explode_ranked_lists(ranked_lists, *PAIR_COLUMNS)
        .withColumn("n_votes", col("score").cast("bigint"))
        .drop("score")
    )


def _collect_votes(neighbours: DataFrame, votes: DataFrame) -> DataFrame:
    """Collect the votes of each user's neighbours as ``(id, books)``, in arrays of bounded size.

    Votes are shuffled as arrays to avoid one row per user and book. A voter with many votes is split into several
    buckets (``ballot``), which are joined separately. A user who receives too many votes for one task has them
    split into several partitions (``part``), with all votes for a book in the same one. Both use the same book
    hash and power-of-two counts, so a large bucket usually maps to a single partition.
    """
    vote_bucket = bucket("book_id", _next_power_of_two(col(N_SALTS_COLUMN)))
    grouped_votes = (
        HotKeys.find(votes, ["voter"])
        .mark(votes)
        .groupBy("voter", vote_bucket.alias("ballot"))
    )
    vote_arrays = grouped_votes.agg(collect_list("book_id").alias("books"))
    vote_counts = grouped_votes.agg(count("*").alias("n_votes"))

    hot_voters = HotKeys.find(neighbours, ["voter"])
    n_received = F.sum("n_votes").over(Window.partitionBy("id"))
    n_parts = _next_power_of_two(
        n_received / Limits.of(votes.sparkSession).hot_key_rows
    )
    neighbour_buckets = hot_voters.join(neighbours, vote_counts).select(
        "id", "voter", "ballot", n_parts.alias("n_parts")
    )

    def get_partition(book: Column) -> Column:
        return bucket(book, col("n_parts"))

    partitions = array_distinct(transform("books", get_partition))
    books_by_partition = transform(
        partitions,
        lambda part: F.filter("books", lambda book: get_partition(book) == part),
    )
    book_arrays = when(col("n_parts") == 1, array("books")).otherwise(
        books_by_partition
    )
    return (
        hot_voters.join(neighbour_buckets, vote_arrays, also_on=["ballot"])
        .select("id", "n_parts", explode(book_arrays).alias("books"))
        .select("id", get_partition(col("books")[0]).alias("part"), "books")
        .repartition("id", "part")
        .groupBy("id", "part")
        .agg(flatten(collect_list("books")).alias("books"))
    )


def _next_power_of_two(number: Column) -> Column:
    return F.pow(2, ceil(log2(greatest(number, lit(1))))).cast("int")
