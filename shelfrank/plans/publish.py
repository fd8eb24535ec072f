"""Batch jobs that export model outputs to downstream systems."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.config import SERVING_TOP_K
from shelfrank.model import Sides
from shelfrank.operators.id_maps import (
    attach_public_ids,
    get_public_id_lookup,
    get_vectors_with_ids,
)
from shelfrank.operators.recommending import recommend_with_fallback
from shelfrank.plans.refresh import stored_setting
from shelfrank.sources.mllib_models import save_mllib_model
from shelfrank.sources.models import load_model
from shelfrank.sources.scratch import materialize, temporary_checkpoints
from shelfrank.sources.tables import read_id_maps, read_interactions
from shelfrank.sources.versions import replace_table

PUBLISHED_COLUMNS = [
    "user_id",
    "list_pos",
    "book_id",
    "public_user_id",
    "public_book_id",
    "score",
    "origin",
]


@temporary_checkpoints()
def publish(
    spark: SparkSession,
    source: str,
    user_map: str,
    book_map: str,
    model_path: str,
    target: str,
    k: int = SERVING_TOP_K,
) -> DataFrame:
    """Overwrite the table at ``target`` with the top ``k`` recommendations for every user in the id map.

    Cold-start users fall back to the most popular books in the interactions at ``source``.
    """
    id_maps = read_id_maps(spark, user_map, book_map)
    users = get_public_id_lookup(id_maps, "user").select("user_id")
    recs_df = recommend_with_fallback(
        load_model(spark, model_path), users, read_interactions(spark, source), k
    )
    return replace_table(
        attach_public_ids(materialize(recs_df), id_maps).select(*PUBLISHED_COLUMNS),
        target,
    )


def export_vectors(
    spark: SparkSession, model_path: str, user_map: str, book_map: str, target: str
) -> Sides:
    """Overwrite the tables ``<target>/user`` and ``<target>/book`` with the factor vectors and all their ids."""
    model = load_model(spark, model_path)
    id_maps = read_id_maps(spark, user_map, book_map)

    def export_side(side: str) -> DataFrame:
        return replace_table(
            get_vectors_with_ids(model, id_maps, side), f"{target}/{side}"
        )

    return Sides.build_concurrently(spark, export_side)


def export_mllib_model(
    spark: SparkSession,
    labels_path: str,
    model_path: str,
    indexers_target: str,
    als_target: str,
) -> None:
    """Export a saved model in a format that plain Spark can load with ``PipelineModel`` and ``ALSModel``.

    Both targets are overwritten. Labels are reindexed from 0, preserving their order.
    """
    model = load_model(spark, model_path, labels_path)
    hyperparams = stored_setting(spark, model_path)
    save_mllib_model(model, hyperparams.rank, indexers_target, als_target)
