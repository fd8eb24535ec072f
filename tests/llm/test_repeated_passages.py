"""Tests for the FM-index and for passage deduplication, checked against a brute-force sliding-window reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import repeated_passages
from shelfrank.llm.fm_index import FMIndex
from shelfrank.llm.repeated_passages import PassageConfig, remove_repeated_passages
from shelfrank.llm.words import offsets
from tests.llm import brute_force
from tests.llm.corpora import row_multiset, make_documents_df, random_text


def test_passage_removal_matches_brute_force(documents, rows):
    assert row_multiset(
        remove_repeated_passages(documents)
    ) == brute_force.without_repeated_passages(rows)


@pytest.mark.parametrize(
    "passages",
    [
        PassageConfig(13, 6, 2000, 5),
        PassageConfig(13, 6, 2000, 10**6),
        PassageConfig(8, 1, 5000, 50),
    ],
)
def test_splitting_anchors_across_shards_preserves_matches(
    spark, as_if_large, passages
):
    boilerplate = random_text(0, 25)
    texts = (
        f"{random_text(n, n % 20, 2)} {boilerplate[: 40 + n % 120]} {random_text(-n, n % 30, 3)}"
        for n in range(700)
    )
    rows = [((i * 37) % 650, text) for i, text in enumerate(texts)]
    expected = brute_force.without_repeated_passages(rows, passages.min_words)
    assert (
        row_multiset(remove_repeated_passages(make_documents_df(spark, rows), passages))
        == expected
    )


@pytest.mark.parametrize("doc_id", [0, 50, None])
def test_duplicate_rows_are_searched_once_and_all_returned(
    spark, as_if_large, watch, doc_id
):
    routes = watch(repeated_passages, "_routes")
    rows = [
        *((n, f"{random_text(n, 20)} {random_text(0, 10 + n)}") for n in range(1, 20)),
        *[(doc_id, random_text(0, 40))] * 300,
    ]
    assert row_multiset(
        remove_repeated_passages(make_documents_df(spark, rows))
    ) == brute_force.without_repeated_passages(rows)
    assert all(
        route.n_words == sum(piece.length for piece in route.pieces) for route in routes
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=40), st.integers(0, 4)),
        min_size=1,
        max_size=8,
    )
)
def test_matching_statistics_match_naive_substring_search(text_owner_pairs):
    texts, owners = zip(*text_owner_pairs)
    symbols = np.array([ord(char) - ord("a") + 1 for char in "".join(texts)], np.int32)
    bounds = offsets([len(text) for text in texts])
    owners = np.array(owners, np.int32)
    index = FMIndex(symbols, np.diff(bounds), owners, n_symbols=3, n_owners=5)
    expected = [
        sum(
            any(
                text[start:] in other_text
                for other_text, other_owner in text_owner_pairs
                if other_owner < owner
            )
            for start in range(len(text))
        )
        for text, owner in text_owner_pairs
    ]
    assert (
        index.matching_statistics(symbols, bounds[:-1], bounds[1:], owners).tolist()
        == expected
    )
