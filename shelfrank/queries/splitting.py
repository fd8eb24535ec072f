"""Queries that split interactions into train, validation and test sets."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.splitting import (
    assign_random_splits,
    is_even_row,
    add_user_row_number,
    move_even_rows_to_train,
)
from shelfrank.plans.split import split
from shelfrank.schemas import INTERACTIONS_SCHEMA
from shelfrank.sources.scratch import work_folder
from shelfrank.sources.splits import read_splits, split_paths, write_splits
from shelfrank.sources.tables import DataFolder


def split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the split job and return each row with its randomly assigned split and its final split."""
    return split(
        spark,
        DataFolder(spark, data_dir).path("interactions"),
        f"{work_folder(spark)}/splits",
    )


def portable_hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a 60/20/20 split using a hash that any engine can reproduce."""
    return assign_random_splits(
        DataFolder(spark, data_dir).read("interactions"), portable=True
    )


def return_even_rows_to_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three input splits with each user's even-numbered held-out rows moved to train."""
    reassigned_df = move_even_rows_to_train(
        DataFolder(spark, data_dir).splits().stacked("origin"), origin="origin"
    )
    return reassigned_df.select(*INTERACTIONS_SCHEMA, "origin", "row_pos", "split_name")


def number_user_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a per-user row number to each interaction, ordered by book."""
    return add_user_row_number(DataFolder(spark, data_dir).read("interactions"))


def odd_numbered_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's odd-numbered test rows, which remain held out."""
    return add_user_row_number(
        DataFolder(spark, data_dir).read("test_interactions")
    ).filter(~is_even_row())


def stored_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three input splits in the split job's output layout and read them back."""
    splits_dir = f"{work_folder(spark)}/splits"
    write_splits(DataFolder(spark, data_dir).splits().stacked(), splits_dir)
    return read_splits(spark, *split_paths(splits_dir)).stacked()
