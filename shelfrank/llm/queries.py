"""Predefined queries over a directory with ``documents``, ``pages``, ``benchmark`` and ``labels`` Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from shelfrank.llm.byte_cnn import Network
from shelfrank.llm.corpus import read, read_documents
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.mixing import MixConfig, mix_sources
from shelfrank.llm.near_duplicates import find_near_duplicates
from shelfrank.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from shelfrank.llm.quality_classifier import fit_quality_classifier, score_quality
from shelfrank.llm.quality_rules import (
    BASE_POLICY,
    compute_rule_ablations,
    passes_policy,
    write_ledger,
)
from shelfrank.llm.repeated_passages import remove_repeated_passages
from shelfrank.llm.token_counts import compute_length_histogram
from shelfrank.llm.token_store import audit_tokens, write_tokens
from shelfrank.llm.tokenizing import get_tokenizer_path
from shelfrank.llm.url_filter import classify_urls
from shelfrank.sources.scratch import work_folder

ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")
RECIPE = MixConfig(weights=(5, 2, 1), budget_share=1.5, max_epochs=2)
END_ID = 2


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return find_near_duplicates(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    return classify_urls(
        read(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS
    ).drop("url")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a data mix 1.5 times the corpus size."""
    mixed = mix_sources(read_documents(spark, data_dir), RECIPE)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether its label was held out from training."""
    documents = read_documents(spark, data_dir)
    scored = score_quality(documents, fit_quality_network(documents, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages, and a digest of the matched item ids."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("bigint")
    digest = sha2(array_join("item_ids", ","), 256)
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask, and verdicts under the base and current policies."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = (~passes_policy(BASE_POLICY)).alias(
        "base_failed"
    ), passes_policy().alias("kept")
    return _materialize_ledger(spark, data_dir).select(
        "doc_id", *metric_columns, *verdicts, "failures"
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many more documents and words each policy version would keep without each of its rules."""
    return compute_rule_ablations(_materialize_ledger(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words duplicated from earlier documents, and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document lengths in tokens, with the quantile and truncated total at each length."""
    return compute_length_histogram(
        read_documents(spark, data_dir), get_tokenizer_path()
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position, length and checksum, as read back from a new token store."""
    return store_and_audit(read_documents(spark, data_dir))


def is_held_out() -> Column:
    """Return a predicate that is true for a deterministic third of the ids and false for a null id."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_quality_network(documents: DataFrame, data_dir: str) -> Network:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    return fit_quality_classifier(
        documents,
        read(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def store_and_audit(documents: DataFrame, store_path: str | None = None) -> DataFrame:
    """Write a new token store, by default to a scratch directory, and read it back."""
    store_path = store_path or f"{work_folder(documents.sparkSession)}/tokens"
    write_tokens(documents, store_path, get_tokenizer_path(), END_ID)
    return audit_tokens(documents.sparkSession, store_path)


def _materialize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_ledger(read_documents(spark, data_dir), f"{work_folder(spark)}/ledger")
