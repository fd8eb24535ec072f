"""Queries that run a streaming job until all available input is processed, then return its output table."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.scratch import work_folder
from shelfrank.sources.tables import DataFolder
from shelfrank.streaming import ingest, monitoring, shelves


def stream_convert_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of interaction CSV lines and append each row to its split."""
    data = DataFolder(spark, data_dir)
    target = work_folder(spark)
    ingest.convert_and_split(spark, data.path("csv_lines"), target).awaitTermination()
    return ingest.read_converted(spark, target)


def stream_training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build deduplicated training triples from a stream of interactions."""
    data = DataFolder(spark, data_dir)
    target = work_folder(spark)
    ingest.collect_triples(spark, *data.split_paths(), target).awaitTermination()
    return ingest.read_triples(spark, target)


def stream_latest_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each updated user-book pair, handling late and duplicate updates."""
    data = DataFolder(spark, data_dir)
    target = work_folder(spark)
    shelves.track_shelves(spark, data.path("shelf_updates"), target).awaitTermination()
    return shelves.read_shelves(spark, target)


def stream_refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unshelved books per user, refreshed whenever the user's shelf changes."""
    data = DataFolder(spark, data_dir)
    target = work_folder(spark)
    updates_path = data.path("shelf_updates")
    interactions_path = data.path("interactions")
    shelves.refresh_recommendations(
        spark, updates_path, interactions_path, data_dir, target
    ).awaitTermination()
    return shelves.read_recommendations(spark, target)


def stream_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each shelf update with the saved model, or flag it as a cold start."""
    data = DataFolder(spark, data_dir)
    target = work_folder(spark)
    monitoring.score_updates(
        spark, data.path("shelf_updates"), data_dir, target
    ).awaitTermination()
    return monitoring.read_scores(spark, target)


def stream_daily_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's daily RMSE and cold-start count, which indicate when to retrain."""
    data = DataFolder(spark, data_dir)
    target = work_folder(spark)
    monitoring.track_daily_error(
        spark, data.path("shelf_updates"), data_dir, target
    ).awaitTermination()
    return monitoring.read_daily_error(spark, target)
