"""Streaming jobs that evaluate a saved model against incoming shelf updates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, to_date, try_divide
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.scoring import predictor, squared_error
from shelfrank.operators.shelves import is_removal
from shelfrank.schemas import SHELF_UPDATES_SCHEMA, TRIPLE_COLUMNS, Schema
from shelfrank.sources.models import load_model
from shelfrank.streaming.runtime import Stream, deduplicate_stream
from shelfrank.streaming.sinks import AppendTable, UpsertTable

SCORED_SCHEMA: Schema = {
    "update_id": "BIGINT",
    "user_id": "BIGINT",
    "book_id": "BIGINT",
    "rating": "INT",
    "prediction": "DOUBLE",
    "is_cold": "BOOLEAN",
}
DAILY_SUMS_SCHEMA: Schema = {
    "n_updates": "BIGINT",
    "n_cold": "BIGINT",
    "n_scored": "BIGINT",
    "squared_error": "DOUBLE",
}


def score_updates(
    spark: SparkSession, source: str, model_path: str, target: str, **pacing
) -> StreamingQuery:
    """Append deduplicated updates, excluding removals, with a ``prediction`` or flagged as ``is_cold``."""
    stream = Stream(spark, source, target, **pacing)
    score = _make_scorer(spark, model_path)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        AppendTable(target, SCORED_SCHEMA).write(score(batch_df), batch_id)

    return stream.for_each_batch(
        _deduplicate_updates(stream.read(SHELF_UPDATES_SCHEMA)), append_batch
    )


def read_scores(spark: SparkSession, target: str) -> DataFrame:
    return AppendTable(target, SCORED_SCHEMA).read(spark)


def track_daily_error(
    spark: SparkSession, source: str, model_path: str, target: str, **pacing
) -> StreamingQuery:
    """Aggregate updates, cold starts and squared errors by ``changed_at`` date, including arbitrarily late data."""
    stream = Stream(spark, source, target, **pacing)
    score = _make_scorer(spark, model_path)
    sink = _daily_metrics_sink(target)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_metrics_df = (
            score(batch_df)
            .groupBy(to_date("changed_at").alias("change_date"))
            .agg(
                count("*"),
                count_if("is_cold"),
                count(squared_error()),
                F.sum(squared_error()),
            )
        )
        combined_df = sink.read(batch_df.sparkSession).union(batch_metrics_df)
        sum_exprs = (F.sum(name).alias(name) for name in DAILY_SUMS_SCHEMA)
        sink.write(combined_df.groupBy("change_date").agg(*sum_exprs), batch_id)

    updates_df = stream.read(SHELF_UPDATES_SCHEMA).filter(col("changed_at").isNotNull())
    return stream.for_each_batch(_deduplicate_updates(updates_df), upsert_batch)


def read_daily_error(spark: SparkSession, target: str) -> DataFrame:
    """Return ``(change_date, n_updates, n_cold, n_scored, rmse)`` for each day processed so far."""
    rmse = sqrt(try_divide("squared_error", "n_scored"))
    return (
        _daily_metrics_sink(target)
        .read(spark)
        .withColumn("rmse", rmse)
        .drop("squared_error")
    )


def _deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Filter out removals and drop redelivered updates, which are exact duplicates."""
    return deduplicate_stream(
        updates_df.filter(~is_removal()).select(
            "update_id", "changed_at", *TRIPLE_COLUMNS
        )
    )


def _make_scorer(
    spark: SparkSession, model_path: str
) -> Callable[[DataFrame], DataFrame]:
    predict = predictor(load_model(spark, model_path), keep_cold=True)
    return lambda batch_df: predict(batch_df).withColumn(
        "is_cold", col("prediction").isNull()
    )


def _daily_metrics_sink(target: str) -> UpsertTable:
    return UpsertTable(
        target, {"change_date": "DATE", **DAILY_SUMS_SCHEMA}, ["change_date"]
    )
