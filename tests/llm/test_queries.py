"""Tests for the built-in queries: output schemas, hashes, and physical plans of the JVM-only queries."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from shelfrank.llm import queries, queries_sql
from shelfrank.llm.__main__ import main
from shelfrank.llm.corpus import read
from shelfrank.llm.personal_data import find_personal_data, mask_personal_data
from shelfrank.llm.quality_rules import build_ledger
from tests.compare import assert_same_table
from tests.llm import brute_force
from tests.llm.corpora import row_multiset

EXPECTED_SCHEMAS = {
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.rule_ablations: "policy string, rule string, kept_documents bigint",
    queries.token_lengths: "n_tokens bigint, n_documents bigint",
    queries.stored_tokens: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
}


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> list[tuple]:
    return list(row_multiset(read(spark, small_dir, "documents"), "doc_id", "text"))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_queries_return_expected_schema(spark, small_dir, query):
    result_df = query(spark, small_dir)
    assert (
        ", ".join(map(" ".join, result_df.dtypes)).startswith(EXPECTED_SCHEMAS[query])
        and result_df.collect()
    )


def test_pii_counts_and_hashes_match_brute_force(spark, small_dir, texts):
    expected = Counter()
    for doc_id, text in texts:
        spans = brute_force.find_pii_spans(text)
        spans_str = ",".join(
            f"{pii_type}:{start}:{end}" for start, end, pii_type in spans
        )
        expected[
            doc_id,
            *(spans_str.count(pii_type) for pii_type in brute_force.PII_RULES),
            sha256(spans_str),
            spans_str,
        ] += 1
    assert row_multiset(queries.personal_data(spark, small_dir)) == expected


@pytest.mark.parametrize(
    "name",
    ["near_duplicates", "url_verdicts", "benchmark_overlap", "repeated_passages"],
)
def test_queries_match_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.register(table, read(spark, medium_dir, table).toArrow())
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert_same_table(getattr(queries, name)(spark, medium_dir), expected)


def test_query_runs_from_cli(spark, small_dir, tmp_path):
    main(["url_verdicts", small_dir, f"{tmp_path}/verdicts"])
    assert row_multiset(spark.read.parquet(f"{tmp_path}/verdicts")) == row_multiset(
        queries.url_verdicts(spark, small_dir)
    )


def test_documents_failing_base_policy_are_never_kept(spark, small_dir):
    for row in queries.rule_verdicts(spark, small_dir).collect():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_quality_scores_hold_out_one_third_of_ids(spark, small_dir):
    scores_df = queries.quality_scores(spark, small_dir)
    assert scores_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores_df.collect()
    )


@pytest.mark.parametrize(
    "operator", [build_ledger, lambda df: mask_personal_data(find_personal_data(df))]
)
def test_quality_rules_and_pii_masking_avoid_python_udfs_and_shuffles(
    spark, small_dir, capsys, operator
):
    operator(read(spark, small_dir, "documents")).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|Exchange|RDD", plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
