"""Tests for benchmark decontamination against a brute-force n-gram search."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from shelfrank.llm import decontamination
from shelfrank.llm.corpus import read
from shelfrank.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    row_multiset,
    make_documents_df,
    edge_case_documents,
    random_text,
)

ITEMS_SCHEMA = "item_id long, text string"
EDGE_CASE_ITEMS = [
    *(
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "One"),
        (5, "one, TWO."),
        (6, "b-c-d"),
        (7, "é İ ß"),
        (8, "la " * 12),
    ),
    *(
        (9, random_text(1, 30)),
        (10, random_text(1, 30)),
        (10, random_text(1, 30)),
        (10, random_text(6, 10)),
        (None, random_text(4, 11)),
    ),
]


def test_contamination_matches_brute_force(spark, medium_dir, documents, rows):
    items = [
        *map(tuple, read(spark, medium_dir, "benchmark").collect()),
        *EDGE_CASE_ITEMS,
    ]
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA).withColumn("window", lit(0))
    assert row_multiset(
        find_contamination(documents, benchmark)
    ) == brute_force.compute_contamination(rows, items)


@pytest.mark.parametrize("window_words", [2, 10])
def test_matches_brute_force_with_skewed_shingles_and_shuffle_joins(
    spark, as_if_large, window_words
):
    rows = [(seed, random_text(seed, seed % 50, vocabulary=2)) for seed in range(120)]
    items = [
        (seed, random_text(seed, 5 + seed % 9, vocabulary=2))
        for seed in range(200, 212)
    ]
    result = find_contamination(
        make_documents_df(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        window_words,
    )
    assert row_multiset(result) == brute_force.compute_contamination(
        rows, items, window_words
    )


def test_frequent_leading_token_does_not_fan_out_candidates(spark, watch):
    candidates = watch(decontamination, "_candidates")
    rows = [(seed, random_text(seed, 40, vocabulary=2)) for seed in range(30)]
    items = [(seed, random_text(seed, 10, vocabulary=2)) for seed in range(100, 900)]
    result = find_contamination(
        make_documents_df(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert row_multiset(result) == brute_force.compute_contamination(rows, items)
    assert (
        len({(row.id, row.start, row.offset) for row in candidates})
        == len(candidates)
        > 0
    )


@pytest.mark.parametrize("items", [EDGE_CASE_ITEMS, []])
def test_drop_contaminated_preserves_clean_rows(spark, items):
    documents = make_documents_df(spark, edge_case_documents())
    result = drop_contaminated(documents, spark.createDataFrame(items, ITEMS_SCHEMA))
    clean_rows = [
        row
        for row in edge_case_documents()
        if not next(iter(brute_force.compute_contamination([row[:2]], items)))[-1]
    ]
    assert result.dtypes == documents.dtypes
    assert row_multiset(result, "doc_id", "text", "source") == Counter(clean_rows)
