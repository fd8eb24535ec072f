"""Batch job that evaluates a saved model on a test split."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.config import EVAL_TOP_K
from shelfrank.operators import evaluation
from shelfrank.sources.models import load_model
from shelfrank.sources.tables import read_interactions


def evaluate(
    spark: SparkSession,
    test_path: str,
    labels_path: str,
    model_path: str,
    k: int = EVAL_TOP_K,
) -> DataFrame:
    """Evaluate a saved model and return one row with RMSE, precision at ``k`` and mean average precision.

    Models saved by the training job include their label mappings, so their path can also be used as ``labels_path``.
    """
    model = load_model(spark, model_path, labels_path)
    return evaluation.evaluate(model, read_interactions(spark, test_path), k)
