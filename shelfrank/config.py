"""Recommender defaults and the size limits that control how work is partitioned into tasks."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

SEED = 20
SPLIT_WEIGHTS = (0.6, 0.2, 0.2)  # train, validation, test
TRAINING_FRACTION = 0.6
USER_SAMPLE_FRACTION = 0.01
ITERATIONS = 10
ALS_RANK = 100
EVAL_TOP_K = 500  # books per user for model evaluation
SERVING_TOP_K = 10  # books per user for serving

# Without this, files from completed shuffles stay on disk until the JVM runs garbage collection.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Limits:
    """Size limits. Override one per session with ``--conf spark.shelfrank.<name>=<number>``."""

    broadcast_bytes: int = 64 * 2**20  # max measured size of a table to broadcast
    hot_key_rows: int = (
        100_000  # keys with more rows are treated as skewed and split across tasks
    )
    block_bytes: int = 256 * 2**20  # max size of the vectors sent to one training task
    tile_vectors: int = 131_072  # vectors per side of one exact-search task
    shard_vectors: int = 131_072  # vectors per shard of a search index
    bucket_rows: int = (
        5_000_000  # interactions per user bucket of the recommendation stream
    )

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        names = (field.name for field in fields(cls))
        overrides = {
            name: spark.conf.get(f"spark.shelfrank.{name}", None) for name in names
        }
        return cls(
            **{
                name: int(value)
                for name, value in overrides.items()
                if value is not None
            }
        )


@contextmanager
def session_default(spark: SparkSession, option: str, value: str) -> Iterator[None]:
    """Set a Spark config for the duration of a ``with`` block, unless the session already sets it."""
    is_unset = spark.conf.get(option, None) is None
    if is_unset:
        spark.conf.set(option, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(option)
