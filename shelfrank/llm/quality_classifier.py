"""Train and apply a byte-level CNN that classifies document quality from labelled examples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from shelfrank.config import SEED
from shelfrank.llm.byte_cnn import CHUNK_BYTES, Network, split_into_chunks, train
from shelfrank.llm.corpus import (
    select_batch_columns,
    map_texts,
    slice_batches,
    select_texts,
)
from shelfrank.llm.words import to_list_array, offsets, concat_ranges
from shelfrank.sources.files import write_new_table

DECISION_THRESHOLD = 0.5


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_chunks: int = 12,
    steps: int = 600,
    seed: int = SEED,
) -> Network:
    """Fit a network to ``labels`` (``doc_id, quality``), using the text as the only feature.

    Training uses a bounded sample (at most 31 MB by default): up to ``max_examples`` labelled documents selected
    by id hash, with up to ``max_chunks`` evenly spaced chunks from each.

    Labels other than 0 and 1, null ids, and ids with conflicting labels or no matching document are ignored. For
    duplicate ids, the lexicographically greatest text is used. Unless both classes are present, all texts get
    the same score, which is 0.5 if there are no examples at all.
    """

    def sample_chunks(batch: pa.RecordBatch) -> dict:
        chunks, chunk_counts = split_into_chunks(batch["text"])
        sample_counts = np.minimum(chunk_counts, max_chunks)
        midpoints = (
            concat_ranges(np.zeros_like(sample_counts), sample_counts) + 0.5
        ) * np.repeat(chunk_counts / sample_counts, sample_counts)
        sampled_chunks = chunks[
            np.repeat(offsets(chunk_counts)[:-1], sample_counts)
            + midpoints.astype(np.int64)
        ]
        return select_batch_columns(batch, ["doc_id", "label"]) | {
            "chunks": to_list_array(
                offsets(sample_counts) * CHUNK_BYTES, sampled_chunks.ravel()
            )
        }

    texts = select_texts(documents)
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy(
        col("doc_id").cast("bigint").alias("doc_id")
    )
    consistent_labels = labels_by_doc.agg(avg("quality").alias("label")).filter(
        col("label").isin(0, 1)
    )
    matched_labels = consistent_labels.join(texts.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    ).limit(max_examples)
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    sample = map_texts(
        examples, sample_chunks, "doc_id bigint, label double, chunks array<smallint>"
    ).toArrow()
    sample = sample.sort_by("doc_id")
    chunk_lists = sample["chunks"].combine_chunks()
    chunks = chunk_lists.flatten().to_numpy().reshape(-1, CHUNK_BYTES)
    chunk_counts = chunk_lists.value_lengths().to_numpy() // CHUNK_BYTES
    return train(chunks, chunk_counts, sample["label"].to_numpy(), steps, seed)


def score_quality(documents: DataFrame, network: Network) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of label 1) and the ``predicted`` label for each row.

    Texts are never truncated, and null text is scored as an empty string. Rows are scored independently, so null
    and duplicate ids pass through. Other columns are ignored, and empty input produces an empty result.
    """
    scored = documents.select(
        col("doc_id").cast("bigint"), _quality_score_column(network).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )


def drop_low_quality(
    documents: DataFrame, network: Network, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``score_quality`` score is at least ``threshold``. All columns are preserved."""
    return documents.filter(_quality_score_column(network) >= threshold)


def save_network(spark: SparkSession, network: Network, path: str) -> None:
    """Save the weights as a table with one row per array. Fails if ``path`` already exists."""
    rows = [
        (name, list(array.shape), array.ravel().tolist())
        for name, array in vars(network).items()
    ]
    weights_df = spark.createDataFrame(
        rows, "name string, shape array<int>, weights array<float>"
    )
    write_new_table(weights_df.coalesce(1), path)


def load_network(spark: SparkSession, path: str) -> Network:
    rows = spark.read.parquet(path).collect()
    return Network(
        **{
            row.name: np.array(row.weights, np.float32).reshape(row.shape)
            for row in rows
        }
    )


def _quality_score_column(network: Network) -> Column:
    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts.fill_null("")})])
        return pa.array(
            np.concatenate(
                [[], *(network.probabilities(batch["text"]) for batch in batches)]
            )
        )

    return quality_score(col("text").cast("string"))
