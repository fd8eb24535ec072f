"""Tests for the byte-level CNN quality classifier: numerical correctness and held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from shelfrank.llm.byte_cnn import (
    CHUNK_BYTES,
    PADDING_ID,
    KERNEL_WIDTH,
    Network,
    split_into_chunks,
)
from shelfrank.llm.corpus import read
from shelfrank.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_classifier,
    load_network,
    save_network,
    score_quality,
)
from shelfrank.llm.queries import is_held_out, fit_quality_network
from tests.llm.corpora import (
    row_multiset,
    make_documents_df,
    edge_case_documents,
    random_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def network(spark, medium_dir) -> Network:
    return fit_quality_network(read(spark, medium_dir, "documents"), medium_dir)


def assert_same_weights(actual: Network, expected: Network):
    np.testing.assert_equal(vars(actual), vars(expected))


def test_held_out_recall_meets_thresholds_for_both_classes(spark, medium_dir, network):
    scored = score_quality(read(spark, medium_dir, "documents"), network)
    confusion_matrix = row_multiset(
        scored.join(read(spark, medium_dir, "labels"), "doc_id").filter(is_held_out()),
        "quality",
        "predicted",
    )
    assert confusion_matrix[1, 1] >= 0.97 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] >= 0.85 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )


def test_training_is_independent_of_held_out_labels_and_partitioning(
    spark, medium_dir, network, tmp_path
):
    flipped = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read(spark, medium_dir, "labels").withColumn("quality", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_weights(
        fit_quality_network(
            read(spark, medium_dir, "documents").repartition(5), str(tmp_path)
        ),
        network,
    )


def test_scores_every_row_and_filters_by_prediction(documents, rows, network):
    scored = score_quality(documents, network).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    filtered = drop_low_quality(documents, network)
    assert filtered.dtypes == documents.dtypes
    assert row_multiset(filtered, "doc_id") == Counter(
        (row.doc_id,) for row in scored if row.predicted
    )


@pytest.mark.parametrize(
    "labels, score",
    [
        ([], 0.5),
        ([(None, 1), (1, None), (2, 7), (3, 0), (3, 1), (999, 1)], 0.5),
        ([(40, 1), (40, 1), (0, 1)], 0.75),
    ],
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    documents = make_documents_df(spark, edge_case_documents())
    scored = score_quality(
        documents,
        fit_quality_classifier(documents, spark.createDataFrame(labels, LABELS_SCHEMA)),
    )
    assert [value for (value,) in row_multiset(scored, "score")] == [
        pytest.approx(score)
    ]


def test_network_save_load_round_trip(spark, network, tmp_path):
    save_network(spark, network, f"{tmp_path}/network")
    assert_same_weights(load_network(spark, f"{tmp_path}/network"), network)


@pytest.mark.parametrize(
    "size", [0, 1, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 1000]
)
def test_chunks_cover_every_kernel_window_without_mixing_texts(size):
    text = random_text(size, 400)[:size]
    chunks, counts = split_into_chunks(pa.array([text, "!" * 300]))
    text_chunks = [
        bytes(chunk[chunk != PADDING_ID].tolist()).decode()
        for chunk in chunks[: counts[0]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[start : start + KERNEL_WIDTH] in chunk for chunk in text_chunks)
        for start in range(size)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (weights.shape for weights in vars(Network.untrained(rng, 0)).values())
    network = Network(*(rng.normal(0, 0.2, shape) for shape in shapes))
    texts = pa.array([random_text(seed, 60)[:200] for seed in range(4)])
    labels = np.array([0, 1, 1, 0])
    gradients = network.gradient(split_into_chunks(texts)[0], labels)

    def perturbed_loss(name: str, delta: np.ndarray) -> float:
        perturbed = Network(**vars(network) | {name: getattr(network, name) + delta})
        return -np.log(abs(1 - labels - perturbed.probabilities(texts))).mean()

    for name, grad in vars(gradients).items():
        delta = rng.normal(0, 1e-7, grad.shape)
        assert (
            perturbed_loss(name, delta) - perturbed_loss(name, -delta)
        ) / 2 == pytest.approx((grad * delta).sum(), rel=1e-4)
