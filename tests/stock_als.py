"""Baseline ``pyspark.ml`` ALS for comparison, configured to minimise the same objective as this library."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame

from shelfrank.config import SEED
from shelfrank.model import Model, ALSParams
from shelfrank.operators.labels import apply_labels, fit_labels
from shelfrank.sources.mllib_models import extract_factors


def build_estimator(params: ALSParams, iterations: int) -> ALS:
    als = ALS(
        implicitPrefs=True,
        rank=params.rank,
        regParam=params.reg,
        alpha=params.alpha,
        seed=SEED,
    )
    return (
        als.setUserCol("user_label")
        .setItemCol("book_label")
        .setMaxIter(iterations)
        .setNumBlocks(2)
    )


def fit_with_mllib(ratings_df: DataFrame, params: ALSParams, iterations: int) -> Model:
    labels = fit_labels(ratings_df)
    return Model(
        labels,
        extract_factors(
            build_estimator(params, iterations).fit(apply_labels(ratings_df, labels))
        ),
    )
