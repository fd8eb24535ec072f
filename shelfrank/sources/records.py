"""Small JSON metadata records stored alongside the tables they describe."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from shelfrank.sources.files import exists, staged


def write_json_record(spark: SparkSession, record: dict, path: str) -> None:
    spark.range(1, numPartitions=1).select(lit(json.dumps(record))).write.text(path)


def read_json_record(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first().value)


def claim_run_folder(spark: SparkSession, run_dir: str, arguments: dict) -> None:
    """Record a resumable run's arguments so that a run with different arguments cannot reuse its output."""
    metadata_dir = f"{run_dir}/run"
    if not exists(spark, metadata_dir):
        with staged(spark, metadata_dir) as staging_dir:
            write_json_record(spark, arguments, f"{staging_dir}/arguments.json")
    elif (
        saved_arguments := read_json_record(spark, f"{metadata_dir}/arguments.json")
    ) != arguments:
        raise FileExistsError(
            f"{run_dir} belongs to a run with other arguments: {saved_arguments}"
        )
