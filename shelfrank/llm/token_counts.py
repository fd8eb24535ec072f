"""Exact token counts from a histogram of tokenized document lengths.

The corpus is tokenized once and aggregated by length. A corpus of N tokens has fewer than sqrt(2 N) + 1 distinct
lengths, so the histogram is small, and all other statistics come from its suffix sums without rereading the texts.
"""

from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shelfrank.frames import build_report_rows
from shelfrank.llm.corpus import map_texts, select_texts
from shelfrank.llm.running_totals import add_exclusive_running_totals
from shelfrank.llm.tokenizing import ENCODE_BATCH_BYTES, broadcast_encoder
from shelfrank.sources.scratch import materialize


def compute_length_histogram(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with the ``n_documents`` of that length and:

    - ``longer_documents`` and ``longer_tokens``: the number of longer documents and their total tokens;
    - ``truncated_tokens``: the corpus token count if every document were truncated to this length;
    - ``share_within``: the fraction of documents that are at most this long;
    - ``total_documents`` and ``total_tokens``: the corpus totals.

    Texts are tokenized in full, without special tokens; a null or empty text has length 0. Every row is counted,
    including those with null or duplicate ids. Other columns are ignored, and empty input yields an empty histogram.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def count_tokens(batch: pa.RecordBatch) -> dict:
        return {"n_tokens": encoder().encode(batch["text"])[1]}

    lengths = map_texts(
        select_texts(documents).select("text"),
        count_tokens,
        "n_tokens bigint",
        ENCODE_BATCH_BYTES,
    )
    counts = materialize(
        lengths.groupBy("n_tokens").agg(count("*").alias("n_documents"))
    )
    length = col("n_tokens")
    n_documents = col("n_documents")
    amounts = {"longer_documents": n_documents, "longer_tokens": length * n_documents}
    totals = counts.agg(*map(F.sum, amounts.values())).first()
    total_documents, total_tokens = (lit(total).cast("bigint") for total in totals)
    return add_exclusive_running_totals(counts, [length.desc()], amounts).withColumns(
        {
            "truncated_tokens": total_tokens
            - col("longer_tokens")
            + length * col("longer_documents"),
            "share_within": (total_documents - col("longer_documents"))
            / total_documents,
            "total_documents": total_documents,
            "total_tokens": total_tokens,
        }
    )


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers each ``share`` of the documents, or null if there are none."""
    cumulative_documents = col("total_documents") - col("longer_documents")

    def build_row(quantile: float) -> dict:
        fraction = Fraction(quantile).limit_denominator(10**6)
        reaches_quantile = (
            cumulative_documents * fraction.denominator
            >= col("total_documents") * fraction.numerator
        )
        return {
            "share": float(quantile),
            "n_tokens": F.min(when(reaches_quantile, col("n_tokens"))),
        }

    return build_report_rows(histogram, map(build_row, quantiles))


def compute_truncation_totals(
    histogram: DataFrame, context_limits: Sequence[int]
) -> DataFrame:
    """Return the corpus's ``cut_documents``, ``kept_tokens`` and ``lost_tokens`` if truncated to each ``context_limit``."""
    length = col("n_tokens")
    document_suffix_sum = col("longer_documents") + col("n_documents")
    token_suffix_sum = col("longer_tokens") + length * col("n_documents")

    def build_row(limit: int) -> dict:
        def get_total_above_limit(suffix_sum: Column) -> Column:
            return coalesce(F.max(when(length > limit, suffix_sum)), lit(0))

        truncated_documents = get_total_above_limit(document_suffix_sum)
        lost_tokens = (
            get_total_above_limit(token_suffix_sum) - limit * truncated_documents
        )
        kept_tokens = coalesce(F.max("total_tokens"), lit(0)) - lost_tokens
        return {
            "context_limit": limit,
            "cut_documents": truncated_documents,
            "kept_tokens": kept_tokens,
            "lost_tokens": lost_tokens,
        }

    return build_report_rows(histogram, map(build_row, context_limits))
