"""Streaming jobs that maintain user-book shelf state and refresh recommendations from shelf updates."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from shelfrank.config import SERVING_TOP_K, Limits
from shelfrank.model import Sides
from shelfrank.operators.exact_search import exact_top_k_search, explode_ranked_lists
from shelfrank.operators.preparation import distinct_users, filter_by_users
from shelfrank.operators.shelves import apply_updates, latest_updates, shelved_rows
from shelfrank.operators.skew import lookup_join
from shelfrank.schemas import PAIR_COLUMNS, SHELF_UPDATES_SCHEMA
from shelfrank.sources.files import exists
from shelfrank.sources.models import load_model
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import read_interactions
from shelfrank.sources.user_buckets import (
    read_user_buckets,
    read_bucket_count,
    user_bucket,
    write_user_buckets,
)
from shelfrank.streaming.runtime import Stream
from shelfrank.streaming.sinks import UpsertTable


def track_shelves(
    spark: SparkSession, source: str, target: str, **pacing
) -> StreamingQuery:
    """Upsert the latest update for each user-book pair, tolerating late and duplicate updates."""
    stream = Stream(spark, source, target, **pacing)
    return stream.for_each_batch(
        latest_updates(stream.read(SHELF_UPDATES_SCHEMA)), _pairs_sink(target).write
    )


def read_shelves(spark: SparkSession, target: str) -> DataFrame:
    """Return the updated user-book pairs that are currently shelved."""
    return shelved_rows(_pairs_sink(target).read(spark))


def refresh_recommendations(
    spark: SparkSession,
    source: str,
    interactions_path: str,
    model_path: str,
    target: str,
    k: int = SERVING_TOP_K,
    **pacing,
) -> StreamingQuery:
    """Recompute the top-k unshelved books for each user in the model whenever their shelf is updated.

    A user's shelf is their static interactions with all updates so far applied. The first run partitions
    those interactions by user bucket, like the updates, so each batch reads only the buckets of its users.
    """
    stream = Stream(spark, source, target, **pacing)
    bucketed_path = f"{target}/interactions"
    if not exists(spark, bucketed_path):
        static_df = read_interactions(spark, interactions_path)
        write_user_buckets(
            static_df,
            bucketed_path,
            max(1, ceil(static_df.count() / Limits.of(spark).bucket_rows)),
        )
    interactions = read_user_buckets(spark, bucketed_path)
    n_buckets = read_bucket_count(spark, bucketed_path)
    pairs_sink = _pairs_sink(target, n_buckets)
    model = load_model(spark, model_path)
    factors = Sides.build_concurrently(
        spark, lambda side: materialize(model.by_id(side))
    )

    def refresh_batch(batch_df: DataFrame, batch_id: int) -> None:
        pairs_sink.write(batch_df, batch_id)
        users = materialize(distinct_users(batch_df))
        (buckets,) = users.agg(collect_set(user_bucket(n_buckets))).first()
        updates = materialize(
            filter_by_users(pairs_sink.read(batch_df.sparkSession, buckets), users)
        )
        base_interactions = filter_by_users(
            interactions.filter(col("bucket_no").isin(buckets)), users
        )
        shelved = (
            apply_updates(base_interactions, updates)
            .select(*PAIR_COLUMNS)
            .toDF("id", "candidate_id")
        )
        queries = materialize(
            lookup_join(factors.user, users.toDF("id"), ["id"], "left_semi")
        )
        _recommendations_sink(target).write(
            exact_top_k_search(queries, factors.book, k, barred=shelved), batch_id
        )

    return stream.for_each_batch(
        latest_updates(stream.read(SHELF_UPDATES_SCHEMA)), refresh_batch
    )


def read_recommendations(spark: SparkSession, target: str) -> DataFrame:
    """Return the current recommendations as ``(user_id, list_pos, book_id, score)``."""
    return explode_ranked_lists(
        _recommendations_sink(target).read(spark), *PAIR_COLUMNS
    )


def _pairs_sink(target: str, n_buckets: int | None = None) -> UpsertTable:
    return UpsertTable(
        f"{target}/pairs", SHELF_UPDATES_SCHEMA, PAIR_COLUMNS, n_buckets=n_buckets
    )


def _recommendations_sink(target: str) -> UpsertTable:
    schema = {"id": "BIGINT", "ids": "ARRAY<BIGINT>", "scores": "ARRAY<DOUBLE>"}
    return UpsertTable(f"{target}/lists", schema, ["id"])
