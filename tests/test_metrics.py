"""Tests for the evaluation metrics, checked against hand-computed values and Spark's built-in evaluators."""

import numpy as np
import pytest
from pyspark.ml.evaluation import RankingEvaluator
from pyspark.sql.functions import col, explode
from shelfrank.functions.vectors import dot
from shelfrank.operators.ranking import (
    find_hits,
    compute_ranking_metrics,
    get_ground_truth_pairs,
)
from tests.tables import make_df

CASES_SCHEMA = {"id": "BIGINT", "ids": "ARRAY<BIGINT>", "truth": "ARRAY<BIGINT>"}


def measure(cases_df, k):
    ground_truth_df = get_ground_truth_pairs(
        cases_df.select(
            col("id").alias("user_label"), explode("truth").alias("book_label")
        )
    )
    return compute_ranking_metrics(find_hits(cases_df, ground_truth_df), k).first()


@pytest.mark.parametrize(
    ("listed", "truth", "precision", "mean_ap"),
    [
        ([1, 2, 3, 4], [1, 3, 9], 2 / 3, 5 / 9),
        ([1, 2], [1, 2, 3, 4, 5], 2 / 3, 2 / 5),
        ([5, 6, 7], [6, 6], 1 / 3, 1 / 2),
        ([1, 2, 3, 4], [4], 0, 1 / 4),
        ([1, 2, 3], [8], 0, 0),
        ([], [8], 0, 0),
    ],
)
def test_precision_at_three_and_average_precision(
    spark, listed, truth, precision, mean_ap
):
    assert measure(
        make_df(spark, [(0, listed, truth)], CASES_SCHEMA), 3
    ) == pytest.approx((1, precision, mean_ap))


def test_ranking_metrics_match_spark_ranking_evaluator(spark):
    rng = np.random.default_rng(3)
    rows = [
        (
            user,
            rng.permutation(60)[: rng.integers(40)],
            rng.integers(60, size=rng.integers(1, 30)),
        )
        for user in range(200)
    ]
    cases_df = make_df(spark, rows, CASES_SCHEMA)
    evaluator_input_df = cases_df.selectExpr(
        "CAST(ids AS ARRAY<DOUBLE>) prediction", "CAST(truth AS ARRAY<DOUBLE>) label"
    )
    expected = [
        RankingEvaluator(metricName=name, k=20).evaluate(evaluator_input_df)
        for name in ("precisionAtK", "meanAveragePrecision")
    ]
    assert measure(cases_df, 20) == pytest.approx((200, *expected))


def test_dot_product_uses_double_precision_for_any_dimension(spark):
    pairs = [
        tuple(np.random.default_rng(n).normal(size=(2, n)).astype("float32"))
        for n in (1, 99, 100, 101)
    ]
    pairs_df = make_df(
        spark, [*pairs, (None, pairs[2][0])], {"x": "ARRAY<FLOAT>", "y": "ARRAY<FLOAT>"}
    )
    expected = [
        pytest.approx(x.astype(float) @ y.astype(float), rel=1e-12) for x, y in pairs
    ]
    assert [row[0] for row in pairs_df.select(dot("x", "y")).collect()] == [
        *expected,
        None,
    ]
