"""Queries that prepare training triples, samples and label mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from shelfrank.functions.ratings import is_rated
from shelfrank.operators import preparation
from shelfrank.operators.labels import (
    apply_labels,
    count_by_id,
    fit_labels,
    union_labels,
)
from shelfrank.operators.ranking import collect_ground_truth_lists
from shelfrank.plans.refresh import extend_stored_labels
from shelfrank.schemas import TRIPLE_COLUMNS
from shelfrank.sources.models import load_labels, save_labels
from shelfrank.sources.scratch import materialize, work_folder
from shelfrank.sources.tables import DataFolder
from shelfrank.sources.versions import replace_table


def filter_rated_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select user, book and rating from rated interactions, with predicate pushdown and column pruning."""
    interactions = DataFolder(spark, data_dir).read("interactions")
    return preparation.project_interactions(
        interactions.filter(is_rated()), TRIPLE_COLUMNS
    )


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (user, book, rating) triples in the interactions."""
    return preparation.distinct_triples(
        DataFolder(spark, data_dir).read("interactions")
    )


def evaluated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users in the validation or test split."""
    return preparation.distinct_users(DataFolder(spark, data_dir).splits().held_out())


def filter_to_evaluated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the training rows to users in the validation or test split."""
    splits = DataFolder(spark, data_dir).splits()
    return preparation.filter_by_users(
        splits.train, preparation.distinct_users(splits.held_out())
    )


def prepare_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training triples: distinct rated rows for users in the validation or test split."""
    return preparation.prepare_training(DataFolder(spark, data_dir).splits())


def subsample_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training triples with a deterministic 60% sample flagged as ``kept``, and write the sample."""
    triples = materialize(
        prepare_training(spark, data_dir).withColumn("kept", preparation.in_subsample())
    )
    replace_table(triples.filter("kept").select(*TRIPLE_COLUMNS), work_folder(spark))
    return triples


def sample_test_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test users with a deterministic 1% sample flagged as ``sampled``, and write the sample."""
    test_df = (
        DataFolder(spark, data_dir)
        .read("test_interactions")
        .filter(col("user_id").isNotNull())
    )
    users = test_df.groupBy("user_id").agg(count("*").alias("n_rows"))
    users = users.withColumn("sampled", preparation.in_user_sample("user_id"))
    replace_table(users.filter("sampled").select("user_id"), work_folder(spark))
    return users


def fit_id_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save dense labels for the ids in the training triples, ordered by descending frequency."""
    triples = materialize(prepare_training(spark, data_dir))
    path = work_folder(spark)
    save_labels(fit_labels(triples), path)
    return count_by_id(triples).join(
        union_labels(load_labels(spark, path)), ["side", "entity_id"]
    )


def apply_saved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the interactions with the saved label mappings, dropping rows with unknown ids."""
    data = DataFolder(spark, data_dir)
    return apply_labels(data.read("interactions"), data.labels())


def extend_saved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the saved label mappings with new users and books, leaving existing labels unchanged."""
    data = DataFolder(spark, data_dir)
    extended_labels = extend_stored_labels(
        spark, data.path("interactions"), data_dir, work_folder(spark)
    )
    existing_ids = union_labels(data.labels()).select(
        "side", "entity_id", lit(False).alias("is_new")
    )
    return (
        union_labels(extended_labels)
        .join(existing_ids, ["side", "entity_id"], "left")
        .fillna(True, ["is_new"])
    )


def ground_truth_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each test user's held-out books into a list of labels."""
    data = DataFolder(spark, data_dir)
    return collect_ground_truth_lists(
        apply_labels(data.read("test_interactions"), data.labels())
    )
