"""Streaming jobs that ingest new interactions into the splits and the training triples."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelfrank.frames import run_concurrently
from shelfrank.functions.ratings import has_ids, is_rated
from shelfrank.operators.csv_lines import parse_lines
from shelfrank.operators.preparation import distinct_users, filter_by_users
from shelfrank.operators.splitting import assign_random_splits
from shelfrank.schemas import (
    CSV_LINES_SCHEMA,
    INTERACTIONS_SCHEMA,
    SPLIT_NAMES,
    TRIPLE_COLUMNS,
    Schema,
)
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import read_interactions, read_table
from shelfrank.streaming.runtime import Stream, deduplicate_stream
from shelfrank.streaming.sinks import AppendTable

CONVERTED_SCHEMA: Schema = {"line_id": "BIGINT", **INTERACTIONS_SCHEMA}


def convert_and_split(
    spark: SparkSession, source: str, target: str, **pacing
) -> StreamingQuery:
    """Parse a stream of CSV lines and append each interaction with non-null IDs to its split's partition.

    Splits are assigned with the portable hash because it does not depend on other rows.
    """
    stream = Stream(spark, source, target, **pacing)
    lines_df = stream.read(CSV_LINES_SCHEMA).filter(col("dataset") == "interactions")
    parsed_df = parse_lines(lines_df, INTERACTIONS_SCHEMA, keep=["line_id"])

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        splits = {
            name: batch_df.filter(col("split_name") == name) for name in SPLIT_NAMES
        }
        run_concurrently(
            spark,
            [
                partial(_split_sink(target, name).write, df, batch_id)
                for name, df in splits.items()
            ],
        )

    return stream.for_each_batch(
        assign_random_splits(parsed_df.filter(has_ids()), portable=True), append_batch
    )


def read_converted(spark: SparkSession, target: str) -> DataFrame:
    """Read the output of ``convert_and_split``. Each split can also be read separately, as the training job does."""
    return read_table(spark, target, CONVERTED_SCHEMA | {"split_name": "STRING"})


def collect_triples(
    spark: SparkSession,
    source: str,
    validation_path: str,
    test_path: str,
    target: str,
    **pacing,
) -> StreamingQuery:
    """Append deduplicated rating triples from an interaction stream, for users in the validation or test set."""
    stream = Stream(spark, source, target, **pacing)
    held_out_df = read_interactions(spark, validation_path).union(
        read_interactions(spark, test_path)
    )
    users_df = materialize(distinct_users(held_out_df))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        _triples_sink(target).write(filter_by_users(batch_df, users_df), batch_id)

    rated_df = (
        stream.read(INTERACTIONS_SCHEMA).filter(is_rated()).select(*TRIPLE_COLUMNS)
    )
    return stream.for_each_batch(deduplicate_stream(rated_df), append_batch)


def read_triples(spark: SparkSession, target: str) -> DataFrame:
    return _triples_sink(target).read(spark)


def _split_sink(target: str, split_name: str) -> AppendTable:
    return AppendTable(f"{target}/split_name={split_name}", CONVERTED_SCHEMA)


def _triples_sink(target: str) -> AppendTable:
    return AppendTable(
        target, {name: INTERACTIONS_SCHEMA[name] for name in TRIPLE_COLUMNS}
    )
