"""Tests for exact top-k search against brute force, covering ties, duplicates, zero vectors and excluded pairs."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfrank.kernels import sweeps, top_k
from shelfrank.kernels.arrays import to_list_column
from shelfrank.kernels.lists import decode_deferred_indices, merge_ranked_lists
from shelfrank.kernels.screen import SketchFilter
from shelfrank.kernels.top_k import CandidateIndex, rank_tile
from shelfrank.operators import exact_search
from shelfrank.operators.exact_search import exact_top_k_search
from shelfrank.operators.tiles import cogroup_tiles
from tests import brute_force
from tests.brute_force import collect_vectors
from tests.tables import make_df, make_vector_df


def edge_case_vectors(rng, n_vectors, n_dims):
    """Generate vectors with norms spanning orders of magnitude. About a third are duplicates and a few are zero."""
    vectors = (
        rng.normal(size=(n_vectors, n_dims)) * rng.lognormal(size=(n_vectors, 1))
    ).astype("float32")
    vectors[rng.random(n_vectors) < 1 / 3] = vectors[0]
    vectors[rng.random(n_vectors) < 0.05] = 0
    return vectors


def assert_same_lists(rows, expected):
    assert sorted(row["id"] for row in rows) == sorted(expected)
    for row in rows:
        ids, scores = expected[row["id"]]
        assert row["ids"] == ids
        np.testing.assert_allclose(row["scores"], scores, rtol=1e-9)


@pytest.mark.parametrize("metric", ["dot", "cosine"])
@pytest.mark.parametrize(
    ("k", "tile_vectors"), [(1, 10_000), (20, 10_000), (5, 40), (150, 64), (1000, 100)]
)
def test_top_k_matches_brute_force(spark, limits, metric, k, tile_vectors):
    limits(tile_vectors=tile_vectors)
    rng = np.random.default_rng(k)
    candidate_ids = (rng.permutation(300) * 2**33 - 5).tolist()
    queries_df = make_vector_df(spark, range(60), edge_case_vectors(rng, 60, 7))
    candidates_df = make_vector_df(spark, candidate_ids, edge_case_vectors(rng, 300, 7))
    excluded_pairs = [
        (query_id, candidate_id)
        for query_id in range(50)
        for candidate_id in candidate_ids
        if query_id < 2 or rng.random() < 0.2
    ]
    excluded_pairs += [
        *excluded_pairs[:40],
        (None, candidate_ids[0]),
        (3, None),
        (3, 12345),
        (999, candidate_ids[1]),
    ]

    result_df = exact_top_k_search(
        queries_df,
        candidates_df,
        k,
        metric,
        make_df(spark, excluded_pairs, {"id": "BIGINT", "candidate_id": "BIGINT"}),
    )

    expected = brute_force.top_k(
        collect_vectors(queries_df),
        collect_vectors(candidates_df),
        k,
        metric,
        set(excluded_pairs),
    )
    assert_same_lists(result_df.collect(), expected)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10_000),
    n_candidates=st.sampled_from([1, 9, 2048, 2049, 7000]),
    n_dims=st.sampled_from([1, 3, 100]),
    k=st.sampled_from([1, 10, 500, 3000]),
    scale=st.sampled_from([1e-30, 1.0, 1e25]),
)
def test_rank_tile_matches_brute_force_at_any_size_and_scale(
    seed, n_candidates, n_dims, k, scale
):
    rng = np.random.default_rng(seed)
    queries, candidates = (
        edge_case_vectors(rng, n, n_dims) * np.float32(scale)
        for n in (12, n_candidates)
    )
    ids = rng.permutation(n_candidates)
    exclusions = [
        rng.permutation(n_candidates + 5)[: rng.choice([0, 3, n_candidates // 2])]
        for _ in queries
    ]

    result = rank_tile(
        pa.table(
            {
                "id": np.arange(12),
                "features": to_list_column(queries),
                "barred": to_list_column(exclusions),
            }
        ),
        pa.table({"id": ids, "tie": ids, "features": to_list_column(candidates)}),
        "dot",
        k,
    )

    excluded_pairs = {
        (query_id, candidate_id)
        for query_id, excluded_ids in enumerate(exclusions)
        for candidate_id in excluded_ids.tolist()
    }
    vectors = dict(enumerate(queries.astype(float))), dict(
        zip(ids.tolist(), candidates.astype(float))
    )
    assert_same_lists(
        result.to_pylist(), brute_force.top_k(*vectors, k, barred=excluded_pairs)
    )


@pytest.mark.parametrize("metric", ["dot", "cosine"])
def test_same_dataframe_can_be_queries_and_candidates(spark, tmp_path, metric):
    make_vector_df(
        spark, range(40), edge_case_vectors(np.random.default_rng(1), 40, 5)
    ).write.parquet(f"{tmp_path}/v")
    vectors_df = spark.read.parquet(f"{tmp_path}/v")
    expected = brute_force.top_k(
        collect_vectors(vectors_df), collect_vectors(vectors_df), 3, metric
    )
    assert_same_lists(
        exact_top_k_search(vectors_df, vectors_df, 3, metric).collect(), expected
    )


def test_cosine_search_prunes_most_blocks_of_clustered_vectors(
    spark, limits, monkeypatch
):
    limits(tile_vectors=50)
    rng, visit_counts = np.random.default_rng(2), []
    vectors = rng.normal(size=(30, 40))[rng.integers(30, size=1000)] + 0.2 * rng.normal(
        size=(1000, 40)
    )
    vectors_df = make_vector_df(spark, range(1000), vectors)

    def spy_cogroup_tiles(queries, blocks, n_visits, entries):
        visit_counts.extend(n_visits)
        return cogroup_tiles(queries, blocks, n_visits, entries)

    monkeypatch.setattr(exact_search, "cogroup_tiles", spy_cogroup_tiles)
    expected = brute_force.top_k(
        collect_vectors(vectors_df), collect_vectors(vectors_df), 5, "cosine"
    )
    assert_same_lists(
        exact_top_k_search(vectors_df, vectors_df, 5, "cosine").collect(), expected
    )
    assert sum(visit_counts) < 0.15 * 1000 * 20


def test_orders_scores_that_differ_below_float32_precision(spark):
    candidates_df = make_vector_df(
        spark, range(50), [[1, i * 2.0**-40] for i in range(50)]
    )
    assert exact_top_k_search(
        make_vector_df(spark, [0], [[1, 1]]), candidates_df, 3
    ).first().ids == [49, 48, 47]


@pytest.mark.parametrize("tile_vectors", [1, 100])
def test_tie_column_overrides_id_as_tiebreaker(spark, limits, tile_vectors):
    limits(tile_vectors=tile_vectors)
    candidates_df = make_vector_df(spark, [1, 2, 3], [[1.0]] * 3).withColumn(
        "tie", -col("id")
    )
    assert exact_top_k_search(
        make_vector_df(spark, [0], [[2.0]]), candidates_df, 2
    ).first().ids == [3, 2]


def test_handles_empty_candidates_and_empty_queries(spark):
    non_empty_df = make_vector_df(spark, [4], [[1.0]])
    empty_df = make_vector_df(spark, [], [])
    assert exact_top_k_search(non_empty_df, empty_df, 5).collect() == [(4, [], [])]
    assert exact_top_k_search(empty_df, non_empty_df, 5).collect() == []


def test_merges_ranked_lists_per_query_across_batches():
    def make_batch(*entries):
        return pa.RecordBatch.from_pylist(
            [
                {"id": query_id, "n": 1, "ids": [candidate_id], "scores": [score]}
                for query_id, candidate_id, score in entries
            ]
        )

    batches = [
        make_batch((1, 10, 0.5), (2, 10, 0.1)),
        make_batch((2, 12, 0.7)),
        make_batch((2, 11, 0.7), (3, 10, 0.0)),
    ]
    merged = pa.Table.from_batches(merge_ranked_lists(batches, ["id"], 2)).select(
        ["id", "n", "ids"]
    )
    assert merged.to_pydict() == {
        "id": [1, 2, 3],
        "n": [1, 3, 1],
        "ids": [[10], [11, 12], [10]],
    }


@pytest.mark.parametrize("arguments", [{"k": 0}, {"k": 1, "metric": "manhattan"}])
def test_rejects_invalid_arguments(spark, arguments):
    vectors_df = make_vector_df(spark, [1], [[1.0]])
    with pytest.raises(ValueError):
        exact_top_k_search(vectors_df, vectors_df, **arguments)


def make_tile(queries, candidates, **query_columns):
    no_exclusions = to_list_column(np.empty((len(queries), 0), "int64"))
    return (
        pa.table(
            {
                "id": np.arange(len(queries)),
                "features": to_list_column(queries),
                "barred": no_exclusions,
                **query_columns,
            }
        ),
        pa.table(
            {"id": np.arange(len(candidates)), "features": to_list_column(candidates)}
        ),
    )


@pytest.mark.parametrize("metric", ["dot", "cosine"])
@pytest.mark.parametrize("n_dims", [1, 100])
def test_rank_tile_returns_only_scores_at_or_above_threshold(metric, n_dims):
    rng = np.random.default_rng(3)
    queries, candidates = (
        vectors[vectors.any(axis=1)]
        for vectors in (edge_case_vectors(rng, n, n_dims) for n in (300, 5000))
    )
    unfiltered = rank_tile(*make_tile(queries, candidates), metric, 50).to_pylist()
    thresholds = [row["scores"][row["id"] % 50] for row in unfiltered]
    filtered = rank_tile(*make_tile(queries, candidates, floor=thresholds), metric, 50)
    for row, threshold, ids in zip(
        unfiltered, thresholds, filtered["ids"].to_pylist(), strict=True
    ):
        assert ids == [
            candidate_id
            for candidate_id, score in zip(row["ids"], row["scores"])
            if score >= threshold
        ]


def test_cosine_search_shuffles_fewer_entries_than_it_returns(spark, limits, calls_of):
    limits(tile_vectors=200)
    rng = np.random.default_rng(4)
    finish_calls = calls_of(exact_search, "finish_lists")
    vectors = rng.normal(size=(12, 40))[rng.integers(12, size=800)] + 0.9 * rng.normal(
        size=(800, 40)
    )
    vectors_df = make_vector_df(spark, range(800), vectors)
    expected = brute_force.top_k(
        collect_vectors(vectors_df), collect_vectors(vectors_df), 20, "cosine"
    )
    assert_same_lists(
        exact_top_k_search(vectors_df, vectors_df, 20, "cosine").collect(), expected
    )
    ((_, extra_entries_df, *_),) = finish_calls
    assert sum(len(row.ids) for row in extra_entries_df.collect()) < 800 * 20


def test_blocks_that_cannot_improve_top_k_emit_no_rows_even_for_zero_vectors(
    spark, limits, calls_of
):
    limits(tile_vectors=40)
    finish_calls = calls_of(exact_search, "finish_lists")
    # The later blocks have norms too large to be pruned, but their vectors are orthogonal to the queries.
    candidates_df = make_vector_df(
        spark, range(200), [[0, 1]] * 160 + [[0.1 + n / 100, 5] for n in range(40)]
    )
    queries_df = make_vector_df(spark, range(20), [[1, 0], [0, 0]] * 10)
    expected = brute_force.top_k(
        collect_vectors(queries_df), collect_vectors(candidates_df), 10
    )
    assert_same_lists(
        exact_top_k_search(queries_df, candidates_df, 10).collect(), expected
    )
    ((_, extra_entries_df, *_),) = finish_calls
    assert extra_entries_df.isEmpty()


def test_high_norm_outlier_does_not_inflate_shortlists(calls_of):
    rng = np.random.default_rng(5)
    rank_calls = calls_of(CandidateIndex, "rank")
    queries = rng.normal(size=(8, 10)).astype("float32")
    candidates = rng.normal(size=(9000, 10)).astype("float32")
    candidates[0] *= 1e8
    expected = brute_force.top_k(
        dict(enumerate(queries.astype(float))),
        dict(enumerate(candidates.astype(float))),
        50,
    )
    assert_same_lists(
        rank_tile(*make_tile(queries, candidates), "dot", 50).to_pylist(), expected
    )
    ((_, _, shortlists, *_),) = rank_calls
    assert 50 <= max(map(len, shortlists)) < 100


def test_memory_is_bounded_with_many_near_duplicate_candidates():
    candidates = np.column_stack(
        [np.ones(30_000), np.arange(30_000) * 2.0**-40]
    ).astype("float32")
    tile = make_tile(np.ones((256, 2), "float32"), candidates)
    tracemalloc.start()
    try:
        result = rank_tile(*tile, "dot", 3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result["ids"].to_pylist() == [[29_999, 29_998, 29_997]] * 256
    assert peak_bytes < 250e6


def test_sketch_filter_prunes_distant_queries_without_losing_matches(calls_of):
    rng = np.random.default_rng(6)
    filter_calls = calls_of(SketchFilter, "may_beat")
    centroids = rng.normal(size=(10, 100))
    queries = (
        centroids[np.arange(100) % 10] + 0.5 * rng.normal(size=(100, 100))
    ).astype("float32")
    candidates = (centroids[0] + 0.5 * rng.normal(size=(1000, 100))).astype("float32")
    result = rank_tile(
        *make_tile(queries, candidates, floor=np.full(100, 0.7)), "cosine", 5
    )

    vectors = dict(enumerate(queries.astype(float))), dict(
        enumerate(candidates.astype(float))
    )
    nearest = brute_force.top_k(*vectors, 5, "cosine")
    assert_same_lists(
        result.to_pylist(),
        {
            query_id: ([], []) if query_id % 10 else neighbours
            for query_id, neighbours in nearest.items()
        },
    )
    (call_args,) = filter_calls
    assert np.flatnonzero(SketchFilter.may_beat(*call_args)).tolist() == list(
        range(0, 100, 10)
    )


def test_angular_pruning_skips_high_norm_vectors_in_other_directions(
    monkeypatch, calls_of
):
    monkeypatch.setattr(top_k, "CANDIDATES_PER_STEP", 64)
    monkeypatch.setattr(sweeps, "QUERIES_PER_GROUP", 10)
    rng = np.random.default_rng(7)
    shortlist_calls = calls_of(CandidateIndex, "shortlists")
    centroids = np.eye(20)[:8]
    queries, candidates = (
        (centroids[np.arange(n) % 8] + 0.03 * rng.normal(size=(n, 20)))
        for n in (80, 2048)
    )
    result = rank_tile(*make_tile(queries, candidates), "dot", 10).to_pylist()
    assert_same_lists(
        result,
        brute_force.top_k(dict(enumerate(queries)), dict(enumerate(candidates)), 10),
    )
    upper_bounds = np.vstack([sweep.ceilings for *_, sweep in shortlist_calls])
    assert (
        min(row["scores"][-1] for row in result) > 0.9
        and (upper_bounds > 0.5).mean() < 0.15
    )


@pytest.mark.parametrize("metric", ["dot", "cosine"])
@pytest.mark.parametrize(
    ("n_dims", "scale"), [(1, 1.0), (2, 1e-30), (3, 1e25), (60, 1.0)]
)
def test_angular_pruning_matches_brute_force(monkeypatch, metric, n_dims, scale):
    monkeypatch.setattr(top_k, "CANDIDATES_PER_STEP", 16)
    monkeypatch.setattr(sweeps, "QUERIES_PER_GROUP", 4)
    rng = np.random.default_rng(n_dims)
    queries, candidates = (
        edge_case_vectors(rng, n, n_dims) * np.float32(scale) for n in (80, 500)
    )
    if metric == "cosine":
        queries, candidates = (
            queries[queries.any(axis=1)],
            candidates[candidates.any(axis=1)],
        )
    exclusions = [rng.permutation(505)[: rng.choice([0, 40])] for _ in queries]
    result = rank_tile(
        *make_tile(queries, candidates, barred=to_list_column(exclusions)), metric, 7
    )
    excluded_pairs = {
        (query_id, candidate_id)
        for query_id, excluded_ids in enumerate(exclusions)
        for candidate_id in excluded_ids.tolist()
    }
    vectors = dict(enumerate(queries.astype(float))), dict(
        enumerate(candidates.astype(float))
    )
    assert_same_lists(
        result.to_pylist(), brute_force.top_k(*vectors, 7, metric, excluded_pairs)
    )


def test_deferred_list_scores_only_candidates_near_top_k_cutoff(calls_of):
    rng = np.random.default_rng(9)
    candidates = rng.normal(size=(1500, 8)).astype("float32").repeat(3, axis=0)
    queries, block = make_tile(rng.normal(size=(30, 8)).astype("float32"), candidates)
    expected_rows = rank_tile(queries, block, "dot", 200).to_pylist()
    index = CandidateIndex(block, "dot")
    scoring_calls = calls_of(CandidateIndex, "entries")
    for deferred, expected in zip(
        rank_tile(queries, block, "dot", 200, hold=True).to_pylist(),
        expected_rows,
        strict=True,
    ):
        assert (deferred["floor"], deferred["last_tie"]) == (
            expected["scores"][-1],
            expected["ids"][-1],
        )
        assert sorted(
            index.ids[np.isin(index.numbers, decode_deferred_indices(deferred["held"]))]
        ) == sorted(expected["ids"])
    assert max(len(positions) for *_, positions in scoring_calls) < 20


def test_deferred_list_of_large_block_uses_about_one_byte_per_entry():
    rng = np.random.default_rng(10)
    candidates = (
        rng.normal(size=(100_000, 4)) * rng.lognormal(sigma=0.2, size=(100_000, 1))
    ).astype("float32")
    queries, block = make_tile(
        np.vstack([np.zeros(4), rng.normal(size=(9, 4))]).astype("float32"), candidates
    )
    expected_ids = rank_tile(queries, block, "dot", 500)["ids"].to_pylist()
    index = CandidateIndex(block, "dot")
    deferred_lists = rank_tile(queries, block, "dot", 500, hold=True)[
        "held"
    ].to_pylist()
    assert np.median([len(encoded) for encoded in deferred_lists]) < 600
    assert [
        sorted(index.ids[decode_deferred_indices(encoded)])
        for encoded in deferred_lists
    ] == [sorted(ids) for ids in expected_ids]
