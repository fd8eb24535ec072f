"""Queries that validate and clean raw data."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.cleaning import deduplicate_pairs
from shelfrank.operators.id_maps import attach_public_ids, audit_id_maps
from shelfrank.plans import ingest, refresh
from shelfrank.sources.scratch import work_folder
from shelfrank.sources.tables import DataFolder


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid CSV lines and return those that violate their schema, with the reason."""
    source = DataFolder(spark, data_dir).path("csv_lines")
    return ingest.quarantine_lines(spark, source, f"{work_folder(spark)}/loaded")


def validate_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid interactions and return those with a null or unmapped id or an out-of-range value."""
    paths = map(
        DataFolder(spark, data_dir).path, ["interactions", "user_id_map", "book_id_map"]
    )
    return ingest.validate(spark, *paths, f"{work_folder(spark)}/validated")


def collapse_repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per user and book, showing which pairs have duplicates or conflicting ratings."""
    return deduplicate_pairs(DataFolder(spark, data_dir).read("interactions"))


def resolve_public_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every interaction with its public user and book ids."""
    data = DataFolder(spark, data_dir)
    return attach_public_ids(data.read("interactions"), data.id_maps())


def id_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the CSV ids that do not map one-to-one to a public id, with the number of affected interactions."""
    data = DataFolder(spark, data_dir)
    return audit_id_maps(data.id_maps(), data.read("interactions"))


def merge_shelf_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the interactions with the change feed's upserts and deletes applied."""
    paths = map(DataFolder(spark, data_dir).path, ["interactions", "shelf_updates"])
    return refresh.merge_updates(spark, *paths, work_folder(spark))
