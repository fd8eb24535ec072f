"""Queries that profile data size, layout and skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from shelfrank.operators.profiling import (
    estimate_activity,
    estimate_matrix_size,
    count_held_out_user_rows,
    summarize_splits,
)
from shelfrank.plans import ingest
from shelfrank.sources.scratch import work_folder
from shelfrank.sources.tables import DataFolder


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, reads, ratings, users, books and shared pairs per split and overall. Registers the split views."""
    splits = DataFolder(spark, data_dir).splits()
    splits.register_views()
    return summarize_splits(splits)


def ratings_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each split's rating distribution with SQL over the split views, to show drift between splits."""
    return DataFolder(spark, data_dir).splits().sql("""
        SELECT 'train' AS split_name, rating, count(*) AS n_rows FROM train GROUP BY rating
        UNION ALL SELECT 'validation', rating, count(*) FROM validation GROUP BY rating
        UNION ALL SELECT 'test', rating, count(*) FROM test GROUP BY rating
        """)


def approx_matrix_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate the size of the user-book rating matrix per split and overall."""
    return estimate_matrix_size(DataFolder(spark, data_dir).splits())


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of interactions per user and per book."""
    return estimate_activity(DataFolder(spark, data_dir).read("interactions"))


def held_out_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation and test users with the size of their training history."""
    return count_held_out_user_rows(DataFolder(spark, data_dir).splits())


def store_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the interactions bucketed by user, then read them back and report each user's bucket and counts."""
    source = DataFolder(spark, data_dir).path("interactions")
    bucketed_df = ingest.store_by_user(spark, source, f"{work_folder(spark)}/by_user")
    by_user = bucketed_df.groupBy("user_id", "bucket_no")
    return by_user.agg(
        count("*").alias("n_rows"), count_distinct("book_id").alias("n_books")
    )
