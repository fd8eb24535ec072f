"""Tests for URL classification, checked against a linear scan of all rules."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfrank.llm.queries import ALLOWED_URLS, BLOCKED_URLS
from shelfrank.llm.url_filter import build_trie, classify_urls, matches
from tests.llm.corpora import row_multiset

URL_CASES = {
    "https://WWW.Example.NET/en/1?x=/de/": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/english": ("example.net", "/english", "net/", "block"),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "https://example.net?next=/en/": ("example.net", "", None, "allow"),
    "http://a.example.com/de/#top": (
        "a.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "x://É.org/fr/\n://net/": ("É.org", "/fr/\n://net/", "org/fr/", "allow"),
    "http://net/" + "a/" * 20_000: ("net", "/" + "a/" * 20_000, "net/", "block"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
HOST_STRATEGY = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATH_STRATEGY = st.just("") | st.text("ab/", max_size=5).map("/".__add__)


@pytest.mark.parametrize("rules_per_trie", [1, 100])
def test_longest_matching_rule_determines_verdict(spark, rules_per_trie):
    pages_df = spark.createDataFrame(
        [(page_id, url) for url in URL_CASES for page_id in (1, 1, None)],
        "page_id long, url string",
    )
    pages_df = pages_df.withColumns(
        {name: lit(0) for name in ("host", "path", "rule", "best", "verdict")}
    )
    classified_df = classify_urls(
        pages_df, ALLOWED_URLS, BLOCKED_URLS, rules_per_trie=rules_per_trie
    )
    assert row_multiset(classified_df) == Counter(
        (page_id, *expected, url)
        for url, expected in URL_CASES.items()
        for page_id in (1, 1, None)
    )
    assert classify_urls(pages_df.limit(0), ALLOWED_URLS).count() == 0


def test_block_rule_wins_ties_and_default_applies_without_rules(spark):
    pages_df = spark.createDataFrame(
        [(1, "http://a.org/x")], "page_id long, url string"
    )
    assert classify_urls(pages_df, ["a.org/"], ["A.org/"]).first().verdict == "block"
    assert classify_urls(pages_df, default="block").select(
        "rule", "verdict"
    ).first() == (None, "block")
    with pytest.raises(ValueError):
        classify_urls(pages_df, ["/no/host"])


@given(
    st.sets(st.tuples(HOST_STRATEGY, PATH_STRATEGY), max_size=30),
    HOST_STRATEGY,
    PATH_STRATEGY,
)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    trie = build_trie(
        (rule_host + rule_path, "block") for rule_host, rule_path in rules
    )
    expected = {
        h + p for h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)
    }
    assert {match[-1] for match in matches(trie, host, path)} == expected
