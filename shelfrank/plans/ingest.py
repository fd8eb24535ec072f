"""Batch jobs that ingest raw data into clean, typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfrank.model import Sides
from shelfrank.operators.cleaning import flag_invalid_interactions
from shelfrank.operators.csv_lines import flag_invalid_lines, parse_valid_lines
from shelfrank.schemas import CSV_SCHEMAS, CSV_LINES_SCHEMA, INTERACTIONS_SCHEMA, SIDES
from shelfrank.sources.csv_files import read_csv
from shelfrank.sources.files import (
    staged,
    write_new_partitions,
    write_new_table,
    write_tables,
)
from shelfrank.sources.mllib_models import load_mllib_model
from shelfrank.sources.models import save_model
from shelfrank.sources.tables import (
    read_id_maps,
    read_input,
    read_interactions,
    read_table,
)
from shelfrank.sources.user_buckets import read_user_buckets, write_user_buckets


def convert_interactions(
    spark: SparkSession, source: str, target: str, header: bool = False
) -> DataFrame:
    """Convert interaction CSV files to a Parquet table. Fails without writing if the target exists."""
    write_new_table(read_csv(spark, source, INTERACTIONS_SCHEMA, header), target)
    return read_table(spark, target, INTERACTIONS_SCHEMA)


def convert_id_maps(
    spark: SparkSession,
    user_source: str,
    book_source: str,
    target: str,
    header: bool = False,
) -> Sides:
    """Convert both id maps to the tables ``user_id_map`` and ``book_id_map`` in the new directory ``target``."""
    source_paths = {
        f"{side}_id_map": source
        for side, source in zip(SIDES, (user_source, book_source))
    }
    tables = {
        name: read_csv(spark, path, CSV_SCHEMAS[name], header)
        for name, path in source_paths.items()
    }
    with staged(spark, target) as staging_dir:
        write_tables(staging_dir, tables)
    return Sides(
        *(
            read_table(spark, f"{target}/{name}", CSV_SCHEMAS[name])
            for name in source_paths
        )
    )


def quarantine_lines(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Parse the valid rows of a table of raw CSV lines and quarantine the invalid ones with a reason.

    Writes one typed table per dataset and a ``quarantine`` table to the new directory ``target``.
    Returns the quarantined lines.
    """
    lines = read_input(spark, source, CSV_LINES_SCHEMA)
    tables = {"quarantine": flag_invalid_lines(lines).filter(col("reason").isNotNull())}
    for dataset, schema in CSV_SCHEMAS.items():
        tables[dataset] = parse_valid_lines(
            lines.filter(col("dataset") == dataset), schema
        )
    with staged(spark, target) as staging_dir:
        write_tables(staging_dir, tables)
    return read_table(
        spark, f"{target}/quarantine", CSV_LINES_SCHEMA | {"reason": "STRING"}
    )


def validate(
    spark: SparkSession, source: str, user_map: str, book_map: str, target: str
) -> DataFrame:
    """Validate interactions and quarantine the invalid ones with a reason.

    Writes the partitions ``status=accepted`` and ``status=quarantine`` to the new directory ``target``.
    Returns the quarantined rows.
    """
    flagged_df = flag_invalid_interactions(
        read_interactions(spark, source), read_id_maps(spark, user_map, book_map)
    )
    status = when(col("reason").isNull(), "accepted").otherwise("quarantine")
    write_new_partitions(
        flagged_df.withColumn("status", status),
        target,
        "status",
        ["accepted", "quarantine"],
    )
    return read_table(
        spark, f"{target}/status=quarantine", INTERACTIONS_SCHEMA | {"reason": "STRING"}
    )


def store_by_user(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write interactions to the new directory ``target``, bucketed by user."""
    write_user_buckets(read_interactions(spark, source), target)
    return read_user_buckets(spark, target)


def import_mllib_model(
    spark: SparkSession, indexers_path: str, als_path: str, target: str
) -> None:
    """Convert a ``pyspark.ml`` ALS model and its string indexer pipeline to this library's model format."""
    save_model(load_mllib_model(spark, indexers_path, als_path), target)
