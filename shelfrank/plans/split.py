"""Batch job that splits an interaction table into train, validation and test sets and writes them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.config import SEED, SPLIT_WEIGHTS
from shelfrank.operators.splitting import assign_splits
from shelfrank.sources.files import require_paths_absent
from shelfrank.sources.scratch import materialize, temporary_checkpoints
from shelfrank.sources.splits import load_splits, write_splits
from shelfrank.sources.tables import read_interactions


def split(
    spark: SparkSession,
    source: str,
    target: str,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign rows to splits, move every second held-out row per user back to train, and write the splits.

    Fails without writing if ``target`` exists. Registers the written splits as the SQL views ``train``,
    ``validation`` and ``test``. Returns each row with its initial split (``drawn``) and final ``split_name``.
    """
    require_paths_absent(spark, target)
    with temporary_checkpoints():
        assigned_df = materialize(
            assign_splits(read_interactions(spark, source), weights, seed), keep=True
        )
    write_splits(assigned_df, target)
    load_splits(spark, target).register_views()
    return assigned_df
